-- dm_data_source: The providers grades and roles refer to.
SELECT * FROM (VALUES ('FM', 'Fantamaster'), ('FPI', 'FantaCalcio.it'), ('ITA', 'Italia'), ('ST', 'Statistical'))
    AS t(data_source_id, name)
