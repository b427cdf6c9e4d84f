-- The reasons to doubt each item's pack sizes.
-- uses: assigned_pack_units, pack_size_candidates, defaulted_pack_sizes
WITH findings (item_code, finding) AS (
    SELECT item_code, 'both_classes' FROM assigned_pack_units WHERE is_inner AND is_outer
    UNION
    SELECT item_code, 'no_usable_size' FROM assigned_pack_units
    WHERE unit_id NOT IN (SELECT unit_id FROM unit_conversions WHERE base_qty >= 1)
    UNION
    SELECT item_code, 'conflicting_sizes' FROM pack_size_candidates GROUP BY item_code
    HAVING count(DISTINCT base_qty) FILTER (is_inner) > 1 OR count(DISTINCT base_qty) FILTER (is_outer) > 1
    UNION
    SELECT item_code, 'fractional_size' FROM defaulted_pack_sizes
    WHERE (inner_size > 1 AND inner_size <> trunc(inner_size)) OR (outer_size > 1 AND outer_size <> trunc(outer_size))
    UNION
    SELECT item_code, 'outer_not_multiple' FROM defaulted_pack_sizes
    WHERE inner_pack > 1 AND outer_pack > 1 AND outer_pack % inner_pack <> 0
)
SELECT item_code, finding, inner_pack, outer_pack FROM findings JOIN defaulted_pack_sizes USING (item_code)
