SELECT
    form_id,
    coalesce(nullif(trim(state, ' '), ''), nullif(trim(reg, ' '), ''), 'Unknown') AS state_name,
    count(*) AS respondents,
    count(*) FILTER ('zolvex' IN brands) AS knows_zolvex,
    count(*) FILTER ('quimbra' IN brands) AS knows_quimbra,
    count(*) FILTER ('tarnoo' IN brands) AS knows_tarnoo,
    count(*) FILTER ('velqua' IN brands) AS knows_velqua,
    count(*) FILTER ('brindo' IN brands) AS knows_brindo,
    count(*) FILTER ('oxmel' IN brands) AS knows_oxmel,
    count(*) FILTER ('pruvia' IN brands) AS knows_pruvia,
    count(*) FILTER ('yendle' IN brands) AS knows_yendle
FROM (
    SELECT *, string_split(brands_known, ' ') AS brands
    FROM submissions
    QUALIFY count(brands_known) OVER (PARTITION BY form_id) > 0
)
GROUP BY ALL
