WITH items AS (
    SELECT *, abs(COLUMNS('^q([678]_\d+)$')::BIGINT - 7) + 1 AS 'r\1' FROM intake_survey
)
SELECT response_id, nullif(external_data_reference, '') AS external_data_reference,
    (q6_1 + r6_6) / 2 AS tipi_extraversion, (q6_7 + r6_2) / 2 AS tipi_agreeableness,
    (q6_3 + r6_8) / 2 AS tipi_conscientiousness, (q6_9 + r6_4) / 2 AS tipi_emot_stability,
    (q6_5 + r6_10) / 2 AS tipi_open_experiences,
    (q7_1::BIGINT + q7_2 + q7_3 + q7_4 + q7_5 + q7_6 + q7_7 + q7_8
        + r7_9 + r7_10 + r7_11 + r7_12 + r7_13 + r7_14 + r7_15 + r7_16) / 16 AS soc_dom_orient,
    q8_1::BIGINT + q8_2 + q8_5 + q8_7 + q8_8 + q8_11 + q8_14
        + r8_3 + r8_4 + r8_6 + r8_9 + r8_10 + r8_12 + r8_13 AS comm_orient_scale,
    q9_1::BIGINT + q9_2 + q9_3 + q9_4 AS horiz_indiv,
    q9_5::BIGINT + q9_6 + q9_7 + q9_8 AS vert_indiv,
    q9_9::BIGINT + q9_10 + q9_11 + q9_12 AS horiz_collect,
    q9_13::BIGINT + q9_14 + q9_15 + q9_16 AS vert_collect
FROM items
