SELECT * EXCLUDE (master) FROM staged_entities
