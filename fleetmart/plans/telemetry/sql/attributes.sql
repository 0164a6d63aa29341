-- The 51 SMART attributes and their positions in the table.
SELECT unnest(ids) AS attribute_id, generate_subscripts(ids, 1) AS position
FROM (
    SELECT [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 170, 171, 172, 173, 174, 177, 180, 181, 182, 183, 184,
            187, 188, 189, 190, 191, 192, 193, 194, 195, 196, 197, 198, 199, 200, 204, 205, 206, 207, 211,
            233, 240, 241, 242, 244, 245, 175, 232] AS ids
)
