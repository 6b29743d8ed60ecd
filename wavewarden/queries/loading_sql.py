"""DuckDB SQL equivalents of the `loading` queries."""

from wavewarden.queries.inputs_sql import SERIES_KEYS, labelled_readings_sql
from wavewarden.schema import TRAINING_CATEGORIES

_IS_SERIES_PATH = r"regexp_full_match(path, '[^/]+/[^/]*\.csv')"
_SERIES_KEYS_FROM_PATH = (
    "split_part(path, '/', 1) AS category, split_part(path, '/', 2)[:-5] AS series_name"
)
_TIMESTAMP_PATTERN = r"'^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'"
_NUMBER_PATTERN = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"

FILE_CATALOG_SQL = f"""
SELECT path AS file_path, split_part(path, '/', 1) AS category, split_part(path, '/', 2) AS filename
FROM (SELECT file_path AS path FROM series_files) WHERE {_IS_SERIES_PATH}"""

FILES_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_files FROM ({FILE_CATALOG_SQL}) GROUP BY ROLLUP (category)"""

READ_SERIES_FILES_SQL = rf"""
WITH lines AS (
    SELECT file_path AS path, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM series_files),
fields AS (
    SELECT path, trim(split_part(line, ',', 1), '"') AS time_text,
           try_cast(regexp_extract(trim(split_part(line, ',', 2), '"'), {_NUMBER_PATTERN}) AS DOUBLE) AS x
    FROM lines WHERE line != '' AND {_IS_SERIES_PATH})
SELECT {_SERIES_KEYS_FROM_PATH}, try_cast(regexp_extract(time_text, {_TIMESTAMP_PATTERN}) AS TIMESTAMP) AS ts,
       if(isfinite(x), x, NULL) AS value
FROM fields"""

_LABEL_DOCUMENTS = """(
    SELECT file_path, if(json_type(try_cast(content AS JSON)) = 'OBJECT', content, NULL) AS document
    FROM label_files)"""

_LABEL_PAIRS = f"""(
    SELECT *, try_cast(regexp_extract(pair[1], {_TIMESTAMP_PATTERN}) AS TIMESTAMP) AS window_start,
           try_cast(regexp_extract(pair[2], {_TIMESTAMP_PATTERN}) AS TIMESTAMP) AS window_end
    FROM (SELECT file_path, entry.key AS path, unnest(entry.value) AS pair
          FROM (SELECT file_path,
                       unnest(map_entries(document::JSON::MAP(VARCHAR, VARCHAR[][]))) AS entry
                FROM {_LABEL_DOCUMENTS})))"""

READ_LABEL_FILES_SQL = f"""
SELECT {_SERIES_KEYS_FROM_PATH}, window_start, window_end
FROM {_LABEL_PAIRS}
WHERE {_IS_SERIES_PATH} AND window_start IS NOT NULL AND window_end IS NOT NULL"""

LABEL_FILE_PROBLEMS_SQL = f"""
SELECT file_path, path AS series_path, pair,
       if({_IS_SERIES_PATH}, 'bad_bounds', 'not_a_series_path') AS problem
FROM {_LABEL_PAIRS}
WHERE NOT {_IS_SERIES_PATH} OR window_start IS NULL OR window_end IS NULL
UNION ALL
SELECT file_path, NULL, NULL, 'unreadable_document'
FROM {_LABEL_DOCUMENTS} WHERE document IS NULL"""

INGEST_SERIES_FOLDER_SQL = f"""
SELECT * FROM {labelled_readings_sql(f"({READ_SERIES_FILES_SQL})", f"({READ_LABEL_FILES_SQL})")}
WHERE category IN {TRAINING_CATEGORIES}"""

CATEGORY_OVERVIEW_SQL = """
SELECT category, count(DISTINCT series_name) AS n_series, count(*) AS n_points,
       min(ts) AS earliest, max(ts) AS latest
FROM readings GROUP BY category"""

MERGE_DELIVERED_FILES_SQL = f"""
WITH stored AS (
    SELECT {SERIES_KEYS}, ts, min(value) FILTER (isfinite(value)) AS old, true AS known
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL),
delivered AS (
    SELECT {SERIES_KEYS}, ts, min(value) AS new
    FROM ({READ_SERIES_FILES_SQL}) WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT {SERIES_KEYS}, ts, coalesce(new, old) AS value,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN new IS NOT NULL AND new IS DISTINCT FROM old THEN 'updated'
            ELSE 'kept' END AS outcome
FROM stored FULL JOIN delivered USING ({SERIES_KEYS}, ts)"""
