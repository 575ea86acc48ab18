"""Random sources with every kind of data quality issue. All values, even corrupt text, are synthetic."""

import random

from bestiary.sources.schemas import FLAG, SOURCE_FILES, TEXT, FieldType
from tests.support.tables import timestamp_at_minute

LONG_IDS = [-(2**63), -3, 0, 2**31, 2**63 - 1]
ENTITY_IDS = [*range(1, 16), *LONG_IDS]
LIST_IDS = [1, 2, 3, 4, 5, 70, -1, 2**63 - 1]
ENTITY_FILES = ("species", "forms", "moves", "evolutions")
INTS = [0, 1, 2, 5, 40, 40, 255, -7, 2**31 - 1, -(2**31)]
TEXTS = [
    "thistlenub",
    "Thistlenub",
    "",
    " ",
    "a\r\n\f\nb \nc\t\xad\u2028",
    "ｚ",
    "😀",
    "it's",
]
METHODS = ["inherited", "inherited", "ｚ", "😀"]
MALFORMED = [
    " ",
    "1.5",
    "n/a",
    "1e2",
    "0x1F",
    "1_0",
    "٣",
    "\x011",
    "\xa01",
    "+-1",
    str(2**63),
]
CHOICES = {
    "language_id": [9, 9, 9, 5],
    "damage_class_id": [1, 2, 2, 3, 3, 4],
    "damage_factor": [0, 50, 100, 200, 200, 33, -50, 2**31 - 1],
    "stat_id": range(8),
    "slot": [1, 1, 2, 2, 3, 0],
    "version_group_id": [25, 25, 24, 0, 63, 64, -1, -(2**31), 2**31 - 1],
}
ROWS = {
    **dict.fromkeys(ENTITY_FILES, 45),
    **dict.fromkeys(
        ("form_types", "form_abilities", "type_efficacy", "flavor_text"), 90
    ),
    **dict.fromkeys(("species_names", "move_names", "species_egg_groups"), 45),
    "form_stats": 600,
    "learnsets": 4000,
}
DELIVERIES = 25
FIELDS = [
    "",
    '""',
    "plain",
    '"a,b"',
    '"two\r\nlines"',
    'stray"quote',
    '"say ""hi"""',
    '"a"b"',
]


def generate_dirty_sources(seed: int) -> dict[str, list]:
    """Generate rows for every source file, the sprite folder and the CSV deliveries."""
    rng = random.Random(seed)
    sources = {
        name: [
            {
                column: _random_value(rng, name, column, field_type)
                for column, field_type in file.columns.items()
            }
            for _ in range(ROWS.get(name, 18))
        ]
        for name, file in SOURCE_FILES.items()
    }
    # Ensure that jobs which look up a single creature have matching rows.
    for name in ("species", "forms"):
        for entity_id, row in enumerate(sources[name][:2], start=1):
            row |= {
                "id": entity_id,
                "identifier": "thistlenub",
                "species_id": entity_id,
            }
    for line_no, row in enumerate(sources["learnsets"], start=-100):
        row |= {
            "line_no": line_no,
            "sent_at": timestamp_at_minute(rng.choice([0, 59.999, 60, 95, 5000])),
        }
    sources["learnsets"] += rng.choices(sources["learnsets"], k=200)
    return sources | {
        "sprite_files": _pictures(rng),
        "csv_files": _random_deliveries(rng),
    }


def _random_value(
    rng: random.Random, file_name: str, column: str, field_type: FieldType
) -> object:
    if rng.random() < 0.04:
        return None
    if field_type == TEXT:
        return rng.choice(METHODS if file_name == "move_methods" else TEXTS)
    is_entity_key = column.endswith(("species_id", "form_id", "move_id"))
    ids = (
        ENTITY_IDS
        if is_entity_key or (column == "id" and file_name in ENTITY_FILES)
        else LIST_IDS
    )
    number = rng.choice(
        CHOICES.get(column, ids if field_type.meant == "bigint" else INTS)
    )
    if field_type.is_number_text:
        valid = [f"{number}", f"{number}", f" {number:+}\t", f"\v{number:03}\n", ""]
        return rng.choice([*MALFORMED, str(2**31)] if rng.random() < 0.05 else valid)
    return rng.choice([0, 0, 1, 1, -2]) if field_type == FLAG else number


def _pictures(rng: random.Random) -> list[tuple]:
    valid_patterns = ("{}.png", "shiny/{}.png", "back/{}.png")
    invalid_patterns = (
        "back/shiny/{}.png",
        "0{}.png",
        "+{}.png",
        "{}.PNG",
        "{}.png\n",
        "{}-winter.png",
    )
    paths = [
        pattern.format(n)
        for n in (*ENTITY_IDS, -9, 2**64)
        for pattern in valid_patterns + invalid_patterns
    ]
    contents = [
        None,
        b"",
        b"not found",
        *(rng.randbytes(size) for size in (1, 2, 57, 58, 300)),
    ]
    return [
        (path, timestamp_at_minute(rng.randrange(999)), rng.choice(contents))
        for path in paths
        if rng.random() < 0.85
    ]


def _random_deliveries(rng: random.Random) -> list[tuple]:
    names = (
        "form_stats",
        "form_types",
        "learnsets",
        "flavor_text",
        "evolutions",
        "new_forms",
    )
    files = [
        (
            delivery,
            name,
            timestamp_at_minute(rng.randrange(999)),
            _random_csv_file(rng, name),
        )
        for delivery in range(DELIVERIES)
        for name in names
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    files.append((DELIVERIES, "Form_Stats", timestamp_at_minute(0), "header\n1,1,1,1"))
    return [(file_no, *file) for file_no, file in enumerate(files, start=-5)]


def _random_csv_file(rng: random.Random, name: str) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, None, "", "\n", '"open header\n1,2,3'])
    field_types = SOURCE_FILES["forms" if name == "new_forms" else name].columns
    columns = list(field_types)
    if name == "new_forms":
        extras = [
            "species_id",
            "height",
            "is_default",
            *rng.choice([[], [], ["id"], ["weight"]]),
        ]
        columns = ["id", "identifier", *rng.sample(extras, rng.randrange(4))]
        rng.shuffle(columns)

    def generate_field(column: str) -> str:
        if field_types[column].stored == "string" or rng.random() < 0.01:
            return rng.choice([*FIELDS, *MALFORMED[:3]])
        if rng.random() < 0.01:
            return rng.choice(MALFORMED)
        number = _random_value(rng, name, column, field_types[column])
        return (
            ""
            if number is None
            else rng.choice(["{}", "{}", '"{}"', " {:+} "]).format(number)
        )

    def generate_record() -> str:
        text = ",".join(map(generate_field, columns))
        if name == "evolutions":
            text = ",".join([text, *rng.choices(FIELDS, k=rng.randrange(3))])
        corrupt_records = [
            "",
            f"{text},",
            text.rpartition(",")[0],
            f'{text},"',
            f'"{text}',
        ]
        return rng.choice(corrupt_records) if rng.random() < 0.05 else text

    has_header = name == "new_forms" or rng.random() < 0.7
    lines = [generate_record() for _ in range(rng.randrange(5))]
    lines.insert(0, ",".join(columns) if has_header or not lines else lines[-1])
    return "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines[:-1]) + (
        lines[-1] + rng.choice(["", "\n", "\r\n"])
    )
