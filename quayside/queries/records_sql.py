"""DuckDB SQL equivalents of the queries in `records`."""

# Avoid nullif: Parquet statistics exclude NaN, so DuckDB would infer from them that no value equals NaN.
VALUE_OR_NULL = "if(isnan(dutiablevaluephp), NULL, dutiablevaluephp)"

VALUED_RECORDS = f"valued AS (SELECT *, {VALUE_OR_NULL} AS value FROM customs_records)"

FILTER_EQ = """
SELECT row_number() OVER (ORDER BY record_id) - 1 AS match_pos, *
FROM customs_records WHERE countryorigin_iso3 = 'CHN'"""

HEAD_N = (
    f"SELECT * RENAME (match_pos AS head_pos) FROM ({FILTER_EQ}) WHERE match_pos < 5"
)

SORT_DESC = f"""
SELECT row_number() OVER (ORDER BY {VALUE_OR_NULL} DESC NULLS LAST, record_id) - 1 AS sort_pos, *
FROM customs_records"""

TOP_K = f"SELECT * FROM ({SORT_DESC}) WHERE sort_pos < 5"

PROJECT_COLUMNS = "SELECT record_id, countryorigin_iso3 AS origin, dutiablevaluephp AS value_php FROM customs_records"

ROW_ORDINAL = """
SELECT row_number() OVER (ORDER BY lodged_at NULLS FIRST, record_id) - 1 AS lodged_pos, record_id, lodged_at
FROM customs_records"""

ROW_COUNT = "SELECT count(*) AS n_rows FROM customs_records"

CUSTOMS_COLUMN_PROFILE = """
WITH present AS (
    SELECT * REPLACE (if(isnan(netmasskg), NULL, netmasskg) AS netmasskg,
        if(isnan(dutiablevaluephp), NULL, dutiablevaluephp) AS dutiablevaluephp,
        if(isnan(dutiestaxes), NULL, dutiestaxes) AS dutiestaxes)
    FROM customs_records),
counts AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM present)
SELECT column_name, n[1] AS n_rows, n[1] - n[2] AS n_missing, n[3] AS n_distinct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)"""

RESENT_RECORD_DEDUP = """
SELECT *, count(*) OVER line AS n_versions
FROM customs_records WHERE entry_id IS NOT NULL AND item_no IS NOT NULL
WINDOW line AS (PARTITION BY entry_id, item_no) QUALIFY record_id = max(record_id) OVER line
UNION ALL
SELECT *, 1 FROM customs_records WHERE entry_id IS NULL OR item_no IS NULL"""

CUSTOMS_AMENDMENT_MERGE = """
WITH latest AS (
    SELECT * FROM customs_amendments WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY amended_at DESC, amendment_id DESC) = 1)
SELECT r.* REPLACE (
        coalesce(r.record_id, a.record_id) AS record_id,
        if(a.record_id IS NULL, r.countryorigin_iso3, a.countryorigin_iso3) AS countryorigin_iso3,
        if(a.record_id IS NULL, r.dutiablevaluephp, a.dutiablevaluephp) AS dutiablevaluephp),
    CASE WHEN a.record_id IS NULL THEN 'kept' WHEN r.record_id IS NULL THEN 'inserted' ELSE 'updated' END AS state,
    a.amendment_id
FROM customs_records r FULL JOIN latest a ON r.record_id = a.record_id
WHERE a.change_kind IS DISTINCT FROM 'delete'"""

ORIGIN_CSV_EXPORT = r"""
SELECT record_id, if(regexp_full_match(countryorigin_iso3, '[A-Z]{3}'), countryorigin_iso3, 'OTHER') AS folder,
    texts[1] AS countryorigin_iso3, texts[2] AS port, texts[3] AS goodsdescription,
    if(isnan(dutiablevaluephp), NULL, dutiablevaluephp) AS dutiablevaluephp
FROM (
    SELECT *, [nullif(regexp_replace(regexp_replace(text, '[^\x00-\xFF]', '?', 'g'), '\r\n?', chr(10), 'g'), '')
               FOR text IN [countryorigin_iso3, port, goodsdescription]] AS texts
    FROM customs_records)"""
