SELECT id, name, genus, generation, region, type1, type2, height, weight, habitat, capture_rate,
       hp, attack, defense, sp_attack, sp_defense, speed
FROM overview WHERE name = 'thistlenub'
