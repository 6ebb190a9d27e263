"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each constant is a query over the input tables registered as views under
their names.  Tests run them with DuckDB and compare with the Spark jobs.
"""

COUNT_MATCHING_LINES = """
SELECT file_name, count(*) AS n_lines,
       count_if(contains(line, 'a')) AS n_with_a,
       count_if(contains(line, 'b')) AS n_with_b
FROM text_lines GROUP BY file_name
"""

DROP_HEADER_LINES = """
WITH csv AS (SELECT file_name, line_no, line FROM text_lines WHERE file_name LIKE '%.csv'),
     heads AS (SELECT file_name, arg_min(line, line_no) AS header FROM csv GROUP BY file_name)
SELECT c.file_name, c.line_no, c.line FROM csv c JOIN heads h USING (file_name) WHERE c.line <> h.header
"""

UNPIVOT_CATALOG_FIELDS = """
WITH p AS (SELECT DISTINCT id, sku, name FROM product_catalog)
SELECT id, 'SKU' AS field, 1 AS field_ord, sku AS value FROM p
UNION ALL
SELECT id, 'Name' AS field, 2 AS field_ord, name AS value FROM p
"""

PREVIEW_ROWS = """
WITH d AS (SELECT DISTINCT doc_id, source, title, text FROM doc_texts)
SELECT doc_id, source,
       CASE WHEN length(title) <= 20 THEN title ELSE substr(title, 1, 17) || '...' END AS title_short,
       CASE WHEN length(text) <= 20 THEN text ELSE substr(text, 1, 17) || '...' END AS text_short
FROM d ORDER BY doc_id LIMIT 20
"""

ASSEMBLE_DOCUMENTS = """
SELECT DISTINCT doc_id, 'document' AS annotator_type, 0 AS "begin",
       CAST(length(text) - 1 AS INTEGER) AS "end", text AS result
FROM doc_texts WHERE text IS NOT NULL
"""

STATIONS = """
WITH p AS (
  SELECT line_no, line, substr(line, 1, 11) AS sid,
         trim(substr(line, 13, 8)) AS la, trim(substr(line, 22, 9)) AS lo,
         trim(substr(line, 32, 6)) AS el, substr(line, 42, 30) AS name
  FROM station_lines),
ok AS (
  SELECT * FROM p
  WHERE length(line) >= 71
    AND regexp_full_match(la, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND regexp_full_match(lo, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND regexp_full_match(el, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
firsts AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY line_no) AS rn FROM ok)
SELECT sid, CAST(la AS DOUBLE) AS lat, CAST(lo AS DOUBLE) AS lon, CAST(el AS DOUBLE) AS elev, name
FROM firsts WHERE rn = 1
"""

READINGS = """
SELECT sid, CAST(strptime(obs_day, '%Y%m%d') AS DATE) AS date, measure,
       arg_max_null(value, loaded_at) AS value, max(loaded_at) AS loaded_at
FROM weather_obs
WHERE regexp_full_match(obs_day, '[0-9]{8}') AND try_strptime(obs_day, '%Y%m%d') IS NOT NULL
GROUP BY sid, obs_day, measure
"""

LOAD_STATION_CATALOG = STATIONS

LOAD_WEATHER_OBS = READINGS

JOIN_OBSERVATIONS_STATIONS = f"""
WITH r AS ({READINGS}), s AS ({STATIONS})
SELECT r.sid, r.date, r.measure, r.value, s.lat, s.lon, s.elev, s.name FROM r JOIN s USING (sid)
"""

CYCLIC_DAY_FEATURES = f"""
WITH r AS ({READINGS})
SELECT sid, date, measure, CAST(dayofyear(date) AS INTEGER) AS doy,
       sin(dayofyear(date) / 365.0 * 2 * pi()) AS doy_sin,
       cos(dayofyear(date) / 365.0 * 2 * pi()) AS doy_cos
FROM r
"""

SEASONAL_FIT = f"""
WITH r AS ({READINGS}),
t AS (
  SELECT sid, measure, value AS y,
         sin(dayofyear(date) / 365.0 * 2 * pi()) AS s, cos(dayofyear(date) / 365.0 * 2 * pi()) AS c
  FROM r WHERE measure IN ('TMAX', 'TMIN') AND value IS NOT NULL AND value <> -9999),
m AS (
  SELECT sid, measure, count(*) AS n, var_pop(s) AS vs, var_pop(c) AS vc, covar_pop(s, c) AS csc,
         covar_pop(s, y) AS csy, covar_pop(c, y) AS ccy, avg(y) AS my, avg(s) AS ms, avg(c) AS mc
  FROM t GROUP BY sid, measure),
f AS (
  SELECT *, vs * vc - csc * csc AS det FROM m),
g AS (
  SELECT sid, measure, n,
         CASE WHEN n >= 3 AND det > 1e-12 THEN (csy * vc - ccy * csc) / det END AS a,
         CASE WHEN n >= 3 AND det > 1e-12 THEN (ccy * vs - csy * csc) / det END AS b, my, ms, mc
  FROM f)
SELECT sid, measure, n, a, b, my - a * ms - b * mc AS intercept, sqrt(a * a + b * b) AS amplitude FROM g
"""

CATALOG_TO_CONLL = """
WITH p AS (
  SELECT DISTINCT id,
         regexp_replace(sku, '^\\s+|\\s+$', '', 'g') AS sku,
         regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
  FROM product_catalog),
u AS (SELECT *, row_number() OVER (ORDER BY id) AS k FROM p WHERE length(sku) > 0 AND length(name) > 0)
SELECT CAST(1 AS BIGINT) AS line_no, '-DOCSTART- -X- -X- O' AS line
UNION ALL SELECT 2 + (k - 1) * 3, sku || chr(9) || 'NNP' || chr(9) || 'I-NP' || chr(9) || 'I-PRODUCT-SKU' || chr(9) FROM u
UNION ALL SELECT 3 + (k - 1) * 3, name || chr(9) || 'NNP' || chr(9) || 'I-NP' || chr(9) || 'I-PRODUCT-DESC' FROM u
UNION ALL SELECT 4 + (k - 1) * 3, '. . O O' FROM u
"""

STATION_CLIMATE_PROFILE = f"""
WITH r AS ({READINGS}), s AS ({STATIONS}),
j AS (
  SELECT r.sid, s.name, s.lat, s.lon, r.measure, r.value,
         sin(dayofyear(r.date) / 365.0 * 2 * pi()) AS sn, cos(dayofyear(r.date) / 365.0 * 2 * pi()) AS cs,
         r.value IS NOT NULL AND r.value <> -9999 AS ok
  FROM r JOIN s USING (sid)),
a AS (
  SELECT sid, any_value(name) AS name, any_value(lat) AS lat, any_value(lon) AS lon, count(*) AS n_rows,
         count_if(measure = 'TMAX') AS n_tmax, count_if(measure = 'TMIN') AS n_tmin, count_if(measure = 'PRCP') AS n_prcp,
         avg(value) FILTER (WHERE measure = 'TMAX' AND ok) AS tmax,
         stddev_samp(value) FILTER (WHERE measure = 'TMAX' AND ok) AS tmaxstd,
         avg(value) FILTER (WHERE measure = 'TMIN' AND ok) AS tmin,
         stddev_samp(value) FILTER (WHERE measure = 'TMIN' AND ok) AS tminstd,
         avg(value) FILTER (WHERE measure = 'PRCP' AND ok) AS precip,
         count(*) FILTER (WHERE measure = 'TMAX' AND ok) AS hn,
         var_pop(sn) FILTER (WHERE measure = 'TMAX' AND ok) AS hvs, var_pop(cs) FILTER (WHERE measure = 'TMAX' AND ok) AS hvc,
         covar_pop(sn, cs) FILTER (WHERE measure = 'TMAX' AND ok) AS hcsc,
         covar_pop(sn, value) FILTER (WHERE measure = 'TMAX' AND ok) AS hcsy,
         covar_pop(cs, value) FILTER (WHERE measure = 'TMAX' AND ok) AS hccy,
         count(*) FILTER (WHERE measure = 'TMIN' AND ok) AS ln,
         var_pop(sn) FILTER (WHERE measure = 'TMIN' AND ok) AS lvs, var_pop(cs) FILTER (WHERE measure = 'TMIN' AND ok) AS lvc,
         covar_pop(sn, cs) FILTER (WHERE measure = 'TMIN' AND ok) AS lcsc,
         covar_pop(sn, value) FILTER (WHERE measure = 'TMIN' AND ok) AS lcsy,
         covar_pop(cs, value) FILTER (WHERE measure = 'TMIN' AND ok) AS lccy
  FROM j GROUP BY sid),
d AS (SELECT *, hvs * hvc - hcsc * hcsc AS hdet, lvs * lvc - lcsc * lcsc AS ldet FROM a
      WHERE n_tmax >= 20 AND n_tmin >= 20 AND n_prcp >= 3)
SELECT sid, name, lat, lon, n_rows, tmax, tmaxstd, tmin, tminstd, precip,
       CASE WHEN hn >= 3 AND hdet > 1e-12 THEN sqrt(power((hcsy * hvc - hccy * hcsc) / hdet, 2)
                                              + power((hccy * hvs - hcsy * hcsc) / hdet, 2)) END AS tmax_amplitude,
       CASE WHEN ln >= 3 AND ldet > 1e-12 THEN sqrt(power((lcsy * lvc - lccy * lcsc) / ldet, 2)
                                              + power((lccy * lvs - lcsy * lcsc) / ldet, 2)) END AS tmin_amplitude
FROM d
"""

PARSE_STAFF_CSV_LINES = f"""
WITH l AS ({DROP_HEADER_LINES}),
f AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM l),
t AS (
  SELECT file_name, line_no, p,
         len(p) = 7 AS seven,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS empno,
         p[2] AS ename, p[3] AS designation,
         CASE WHEN p[4] IN ('', 'NULL') THEN NULL
              WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS manager,
         p[4] IN ('', 'NULL') OR regexp_full_match(p[4], '[+-]?[0-9]+') AS mgr_ok,
         CASE WHEN regexp_full_match(p[5], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN TRY_CAST(try_strptime(p[5], '%m/%d/%Y') AS DATE) END AS hire_date,
         CASE WHEN regexp_full_match(p[6], '[+-]?[0-9]+') THEN TRY_CAST(p[6] AS BIGINT) END AS sal,
         CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS deptno
  FROM f)
SELECT file_name, line_no, empno, ename, designation, manager, hire_date, sal, deptno FROM t
WHERE seven AND empno IS NOT NULL AND mgr_ok AND hire_date IS NOT NULL AND sal IS NOT NULL AND deptno IS NOT NULL
"""


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL by job name."""
    return {
        "count_matching_lines": COUNT_MATCHING_LINES,
        "drop_header_lines": DROP_HEADER_LINES,
        "unpivot_catalog_fields": UNPIVOT_CATALOG_FIELDS,
        "preview_rows": PREVIEW_ROWS,
        "assemble_documents": ASSEMBLE_DOCUMENTS,
        "parse_staff_csv_lines": PARSE_STAFF_CSV_LINES,
    }
