-- All readings without the attributes that no model reports, and the remaining measures as a list.
SELECT *, list_value(*COLUMNS('^[nr]_\d+$')) AS measure_list
FROM (
    SELECT COLUMNS(lambda name:
        NOT regexp_full_match(name, '[nr]_(2|3|4|6|7|8|10|11|13|189|191|193|200|204|205|207|240)'))
    FROM smart_readings
)
