-- The rounded lines that move something.
-- uses: lines_in_final_packs
SELECT * FROM lines_in_final_packs WHERE quantity > 0
