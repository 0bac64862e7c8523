"""DuckDB SQL reference implementations of the `deliveries` queries."""

MISSING_VALUE_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"

CSV_RECORDS = r"""
decoded AS MATERIALIZED (
    SELECT file_id, array_to_string([chr(('0x' || byte)::int) FOR byte IN regexp_extract_all(hex(content), '..')], '')
        AS text
    FROM customs_files),
lines AS MATERIALIZED (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS found FROM decoded)),
split AS MATERIALIZED (
    SELECT file_id, line_no,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
    FROM lines),
headers AS (
    SELECT file_id, fields AS header, list_has_all(fields, ['countryorigin_iso3', 'dutiablevaluephp']) AS is_usable
    FROM split WHERE line_no = 1),
csv_records AS MATERIALIZED (
    SELECT *, len(fields) > len(header) AS has_surplus FROM split JOIN headers USING (file_id) WHERE line_no > 1)"""

NAMED_FIELDS = f"""{CSV_RECORDS},
named_fields AS MATERIALIZED (
    SELECT file_id, line_no, is_usable, unnest(header) AS column_name, unnest(fields) AS field
    FROM csv_records WHERE NOT has_surplus)"""

VALID_RECORDS = f"""{NAMED_FIELDS},
by_name AS MATERIALIZED (
    SELECT file_id, line_no, map(list(column_name), list(if(field IN {MISSING_VALUE_TOKENS}, NULL, field))) AS f
    FROM named_fields WHERE is_usable GROUP BY ALL),
kept AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id, file_id,
        try_cast(if(regexp_full_match(f['entry_id'], {INTEGER_PATTERN}), f['entry_id'], NULL) AS bigint) AS entry_id,
        try_cast(if(regexp_full_match(f['item_no'], {INTEGER_PATTERN}), f['item_no'], NULL) AS bigint) AS item_no,
        f['lodged_at'] AS lodged_at, f['port'] AS port,
        try_cast(if(regexp_full_match(f['importer_id'], {INTEGER_PATTERN}), f['importer_id'], NULL) AS bigint) AS importer_id,
        f['hscode'] AS hscode, f['goodsdescription'] AS goodsdescription,
        f['countryorigin_iso3'] AS countryorigin_iso3, f['countryexport_iso3'] AS countryexport_iso3,
        CASE lower(f['preferential']) WHEN 'true' THEN true WHEN 'false' THEN false END AS preferential,
        if(regexp_full_match(f['netmasskg'], {NUMBER_PATTERN}), f['netmasskg'], NULL)::double AS netmasskg,
        try_cast(f['dutiablevaluephp'] AS double) AS dutiablevaluephp,
        if(regexp_full_match(f['dutiestaxes'], {NUMBER_PATTERN}), f['dutiestaxes'], NULL)::double AS dutiestaxes
    FROM by_name WHERE coalesce(regexp_full_match(f['dutiablevaluephp'], {NUMBER_PATTERN}), true))"""

REPORT_PREVIEWS = f"""{VALID_RECORDS},
chunked AS MATERIALIZED (
    SELECT *, coalesce(least(row_id // nullif(count(*) OVER () // 4, 0) + 1, 4), 4)::int AS chunk_id FROM kept),
previews AS (
    SELECT section, pos, row_id, countryorigin_iso3, goodsdescription, dutiablevaluephp AS value_php, chunk_id
    FROM (
        SELECT 'filter' AS section, row_number() OVER (ORDER BY row_id) - 1 AS pos, *
        FROM chunked WHERE countryorigin_iso3 = 'CHN'
        UNION ALL
        SELECT 'sort', row_number() OVER (ORDER BY dutiablevaluephp DESC NULLS LAST, row_id) - 1, * FROM chunked)
    WHERE pos < 5)"""

CUSTOMS_REPORT = f"""
WITH {REPORT_PREVIEWS}
SELECT * EXCLUDE (chunk_id) FROM previews
UNION ALL BY NAME
SELECT 'aggregate' AS section, row_number() OVER (ORDER BY countryorigin_iso3) - 1 AS pos, countryorigin_iso3,
    avg(dutiablevaluephp) AS value_php
FROM kept WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3"""

CUSTOMS_CHUNKED_REPORT = f"""
WITH {REPORT_PREVIEWS}
SELECT * FROM previews
UNION ALL BY NAME
SELECT 'aggregate' AS section, row_number() OVER (ORDER BY countryorigin_iso3) - 1 AS pos, countryorigin_iso3,
    avg(mean) AS value_php
FROM (SELECT chunk_id, countryorigin_iso3, avg(dutiablevaluephp) AS mean FROM chunked GROUP BY ALL)
WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3"""

CUSTOMS_CSV_LOAD = f"WITH {VALID_RECORDS} SELECT * FROM kept"

CUSTOMS_CSV_VALIDATION = f"""
WITH {CSV_RECORDS},
counts AS (
    SELECT file_id, count(*) AS n_records, count(*) FILTER (has_surplus) AS n_surplus,
        count(*) FILTER (len(fields) < len(header)) AS n_short,
        count(*) FILTER (is_usable AND NOT has_surplus AND value NOT IN {MISSING_VALUE_TOKENS}
            AND NOT regexp_full_match(value, {NUMBER_PATTERN})) AS n_bad_value
    FROM (SELECT *, fields[list_position(header, 'dutiablevaluephp')] AS value FROM csv_records)
    GROUP BY file_id)
SELECT file_id, file_name,
    CASE WHEN header IS NULL THEN 'empty' WHEN is_usable THEN 'ok' ELSE 'missing_column' END AS status,
    coalesce(n_records, 0) AS n_records, coalesce(n_surplus, 0) AS n_surplus, coalesce(n_short, 0) AS n_short,
    coalesce(n_bad_value, 0) AS n_bad_value,
    coalesce(if(is_usable, n_records - n_surplus - n_bad_value, 0), 0) AS n_kept,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM customs_files LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)"""

CSV_SCHEMA_INFERENCE = f"""
WITH {NAMED_FIELDS},
names AS (SELECT column_name, count(*) AS n_files FROM (SELECT unnest(header) AS column_name FROM headers) GROUP BY ALL)
SELECT column_name,
    CASE WHEN count(field) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(field, {INTEGER_PATTERN}) AND try_cast(field AS bigint) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, {NUMBER_PATTERN})) THEN 'double'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    n_files, count(field) AS n_values, count(*) FILTER (NOT regexp_full_match(field, {NUMBER_PATTERN})) AS n_not_number
FROM names LEFT JOIN (SELECT * FROM named_fields WHERE field NOT IN {MISSING_VALUE_TOKENS}) USING (column_name)
GROUP BY column_name, n_files"""

CSV_MISSING_VALUES = f"""
WITH {NAMED_FIELDS}
SELECT column_name, field AS token, count(*) AS n_fields FROM named_fields WHERE field IN {MISSING_VALUE_TOKENS} GROUP BY ALL"""

SCAN_FIRST_N = f"""
WITH {VALID_RECORDS}
SELECT n_limit, row_id, file_id, hscode, countryorigin_iso3, dutiablevaluephp
FROM (SELECT *, unnest([100000, 1000]::bigint[]) AS n_limit FROM kept) WHERE row_id < n_limit"""

UNION_ALL = f"""
WITH {VALID_RECORDS}
SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_id, 'records' AS source, hscode, countryorigin_iso3,
    countryexport_iso3, if(isnan(dutiablevaluephp), NULL, dutiablevaluephp) AS dutiablevaluephp
FROM customs_records
UNION ALL
SELECT row_id + (SELECT count(*) FROM customs_records), 'files', hscode, countryorigin_iso3, countryexport_iso3,
    dutiablevaluephp
FROM kept"""
