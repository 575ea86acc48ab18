"""A small synthetic catalogue in which every row passes validation."""

from tests.support.tables import timestamp_at_minute


def species(number: int | None, **values) -> dict:
    """Build a species row with valid defaults, overridden by ``values``."""
    flags = (
        "is_baby",
        "has_gender_differences",
        "forms_switchable",
        "is_legendary",
        "is_mythical",
    )
    defaults = {"generation_id": 1, "color_id": 1, "shape_id": 1, "growth_rate_id": 1}
    defaults |= dict.fromkeys(flags, 0)
    return {"id": number, "identifier": f"species-{number}"} | defaults | values


def form(number: int | None, **values) -> dict:
    """Build a form row with valid defaults, overridden by ``values``."""
    return {
        "id": number,
        "identifier": f"form-{number}",
        "species_id": 1,
        "is_default": 1,
    } | values


def move(number: int | None, **values) -> dict:
    """Build a move row with valid defaults, overridden by ``values``."""
    return {
        "id": number,
        "identifier": f"move-{number}",
        "priority": 0,
        "target_id": 1,
    } | values


def evolution(number: int | None, **values) -> dict:
    """Build an evolution row with valid defaults, overridden by ``values``."""
    flags = {"needs_overworld_rain": 0, "turn_upside_down": 0}
    return (
        {"id": number, "evolved_species_id": 2, "evolution_trigger_id": 1}
        | flags
        | values
    )


CLEAN_SOURCES = {
    "regions": [(1, "fenland")],
    "generations": [(1, 1, "first-age")],
    "types": [(1, "moss", 1, 3), (2, "ember", 1, 3), (3, "flint", 1, 2)],
    "colors": [(1, "green")],
    "shapes": [(1, "lump")],
    "habitats": [(7, "bog")],
    "growth_rates": [(1, "slow")],
    "abilities": [(1, "thorns", 1, 1), (2, "doze", 1, 0)],
    "ability_prose": [(1, 5, "Pique.", "long"), (1, 9, "Pricks.", "long\ntext")],
    "move_targets": [(1, "one-foe")],
    "move_methods": [(1, "by-level"), (2, "inherited"), (3, "taught")],
    "egg_groups": [(1, "plant"), (2, "beast"), (3, "stone")],
    "evolution_triggers": [(1, "grow")],
    "items": [(1, "sun-pebble"), (2, "old-bell")],
    "type_efficacy": [(1, 3, 200), (2, 1, 200), (2, 3, 50), (3, 2, 200), (3, 1, 0)],
    "species": [
        species(2, evolves_from_species_id=1, evolution_chain_id=1),
        species(1, identifier="thistlenub", evolution_chain_id=1, habitat_id=" 7 "),
        species(3, evolution_chain_id=2, is_legendary=1),
    ],
    "forms": [
        form(1, identifier="thistlenub", height=7, weight=69, base_experience="64"),
        form(2, species_id=2, base_experience="142"),
        form(3, species_id=3, base_experience=""),
        form(10, species_id=None, is_default=0),
    ],
    "form_stats": [
        (f, stat, 10 * f + stat, stat // 6) for f in (1, 2) for stat in range(1, 7)
    ],
    "form_types": [(1, 1, 1), (2, 1, 1), (2, 3, 2), (3, 2, 1)],
    "form_abilities": [(1, 1, 0, 1), (1, 2, 1, 3)],
    "species_egg_groups": [(1, 1), (2, 1), (2, 2), (3, 2)],
    "moves": [
        move(1, type_id=1, power="40", pp="35", damage_class_id=2),
        move(2, type_id=2, power="100", pp="5", damage_class_id=3),
        move(3, type_id=3, power="", damage_class_id=1),
    ],
    "species_names": [(1, 5, "Chardon", "Graine"), (1, 9, "Thistlenub", "Seedling")],
    "move_names": [(1, 9, "Nudge"), (2, 9, "Scorch")],
    "flavor_text": [
        (1, 1, 9, 'It says\n"hi", twice.'),
        (1, 2, 9, 'It says\f"hi", twice.'),
    ],
    "evolutions": [
        evolution(1, minimum_level="16", trigger_item_id="1", held_item_id="2")
    ],
    "learnsets": [
        (1, 25, 1, 1, 5),
        (1, 25, 2, 2, 0),
        (1, 25, 3, 1, 1),
        (1, 24, 1, 1, 3),
        (2, 25, 2, 2, 0),
        (3, 25, 2, 1, 40),
    ],
    "sprite_files": [
        ("1.png", timestamp_at_minute(1), b"front"),
        ("shiny/1.png", timestamp_at_minute(2), b"shiny"),
        ("back/1.png", timestamp_at_minute(3), b"\x00\xff"),
        ("back/2.png", timestamp_at_minute(4), b"back"),
    ],
}
