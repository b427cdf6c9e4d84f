-- The unit assignments that can define a pack.
SELECT * FROM item_units WHERE unit_type = 'P'
