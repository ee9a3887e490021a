"""DuckDB SQL stating what each query returns, over views named after the
tables (``profiles_raw``, ``profile_lines``, ``source_files``,
``mean_partials``). The tests run it beside the Spark jobs and compare.

Quantiles use ``quantile_cont``, DuckDB's linear interpolation at (n-1)p,
the same definition the cleaning job uses.
"""

from __future__ import annotations

from patronage.schema import AMOUNTS, EMPTY_TRAILING, RAW_COLUMNS, RAW_NAMES, TEXT_COLUMNS

_AMOUNT_SUM = ("MntWines + MntFruits + MntMeatProducts + MntFishProducts"
               " + MntSweetProducts + MntGoldProds")
_YEAR = "regexp_extract(Dt_Customer, '([^/]*)$', 1)"
_INCOME = "CASE WHEN isnan(Income) THEN NULL ELSE Income END"
_CLEAN_COLS = ", ".join("2022 - Year_Birth AS Age" if c == "Year_Birth" else c
                        for c in RAW_NAMES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in RAW_NAMES) + " AND NOT isnan(Income)"

# Rows of profiles_raw prepared for the fences: age derived, complete rows.
_PREPARED = f"SELECT {_CLEAN_COLS} FROM profiles_raw WHERE {_COMPLETE}"

# The clean table, as a reusable CTE chain ending in relation "clean".
_CLEAN_CTES = f"""
prepared AS ({_PREPARED}),
fi AS (SELECT quantile_cont(Income, 0.25) AS q1, quantile_cont(Income, 0.75) AS q3
       FROM prepared),
inc AS (SELECT prepared.* FROM prepared, fi
        WHERE Income > q1 - 1.5 * (q3 - q1) AND Income < q3 + 1.5 * (q3 - q1)),
fa AS (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3 FROM inc),
clean AS (SELECT inc.* FROM inc, fa
          WHERE Age > q1 - 1.5 * (q3 - q1) AND Age < q3 + 1.5 * (q3 - q1))"""

# Typed rows parsed from the export lines, as CTEs ending in "typed".
_INT = "-?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed_field(i: int, name: str, dtype) -> str:
    f = f"f[{i + 1}]"
    if name in TEXT_COLUMNS:
        return f"CASE WHEN {f} <> '' THEN {f} END AS {name}"
    if dtype.typeName() == "double":
        return f"CASE WHEN regexp_full_match({f}, '{_DEC}') THEN TRY_CAST({f} AS DOUBLE) END AS {name}"
    sql_type = "BIGINT" if dtype.typeName() == "long" else "INTEGER"
    return f"CASE WHEN regexp_full_match({f}, '{_INT}') THEN TRY_CAST({f} AS {sql_type}) END AS {name}"


_TEXT = ("CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) "
         "ELSE line END")
_DATA_LINES = f"""
nocr AS (SELECT file_name, line_no, {_TEXT} AS t FROM profile_lines),
nobom AS (SELECT file_name, line_no,
                 CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS t
          FROM nocr),
data AS (SELECT file_name, line_no, string_split(t, ';') AS f FROM nobom
         WHERE t <> '' AND string_split(t, ';')[1] <> 'ID')"""
_TYPED_CTES = _DATA_LINES + """,
typed AS (SELECT file_name, line_no, """ + ",\n  ".join(
    _typed_field(i, n, t) for i, (n, t) in enumerate(RAW_COLUMNS)) + " FROM data)"

_CLEAN_FROM_TYPED = _CLEAN_CTES.replace("FROM profiles_raw", "FROM typed")

EDUCATION_COUNTS = """
SELECT Education AS education_status, count(*) AS cnt FROM profiles_raw GROUP BY 1"""

SPEND_TOTALS = f"""
SELECT ID, {_AMOUNT_SUM} AS total_spent, {_YEAR} AS year FROM profiles_raw"""

SPEND_THRESHOLDS = f"""
SELECT avg(MntWines) AS mean_wine, 1.5 * avg(MntWines) AS wine_threshold,
       avg({_INCOME}) AS mean_income, avg(total) AS mean_total_spent,
       1.5 * avg(total) AS spend_upper, 0.25 * avg(total) AS spend_lower
FROM (SELECT *, {_AMOUNT_SUM} AS total FROM profiles_raw)"""

SPEND_PARTIALS_BY_COHORT = f"""
WITH b AS (SELECT {_YEAR} AS year, CAST(MntWines AS DOUBLE) AS w, {_INCOME} AS i,
                  CAST({_AMOUNT_SUM} AS DOUBLE) AS s FROM profiles_raw)
SELECT year, 'MntWines' AS metric, count(w) AS cnt, coalesce(sum(w), 0) AS total FROM b GROUP BY year
UNION ALL
SELECT year, 'Income', count(i), coalesce(sum(i), 0) FROM b GROUP BY year
UNION ALL
SELECT year, 'total_spent', count(s), coalesce(sum(s), 0) FROM b GROUP BY year"""

MERGE_PARTIAL_MEANS = """
SELECT metric, CAST(sum(cnt) AS BIGINT) AS cnt, sum(total) AS total,
       CASE WHEN sum(cnt) = 0 THEN NULL ELSE sum(total) / sum(cnt) END AS mean
FROM mean_partials WHERE total IS NOT NULL GROUP BY metric"""

PARTIAL_MEANS_BY_DAY = """
SELECT metric, load_date, CAST(sum(cnt) AS BIGINT) AS cnt, sum(total) AS total,
       CASE WHEN sum(cnt) = 0 THEN NULL ELSE sum(total) / sum(cnt) END AS mean
FROM mean_partials WHERE total IS NOT NULL GROUP BY metric, load_date"""

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (" OR isnan(Income)" if c == "Income" else "") + ") AS nulls FROM profiles_raw"
    for c in RAW_NAMES + EMPTY_TRAILING)

DROP_INCOMPLETE_ROWS = f"""
SELECT {", ".join(RAW_NAMES)} FROM profiles_raw WHERE {_COMPLETE}"""

COHORT_TOKEN_DISAGREEMENTS = f"""
SELECT ID, Dt_Customer, third_token, last_token FROM (
  SELECT ID, Dt_Customer,
         CASE WHEN len(string_split(Dt_Customer, '/')) >= 3
              THEN string_split(Dt_Customer, '/')[3] END AS third_token,
         {_YEAR} AS last_token
  FROM profiles_raw WHERE Dt_Customer IS NOT NULL)
WHERE third_token IS NULL OR third_token <> last_token
   OR NOT regexp_full_match(last_token, '[0-9][0-9]')"""


def _segments_sql(source: str, strict_paper: bool = False, low: bool = True) -> str:
    paper_op = "<" if strict_paper else "<="
    low_cases = f"""
    WHEN inc < mi AND total <= 0.25 * ms AND yr = '21' THEN 'Bronze'
    WHEN inc < mi AND total {paper_op} 0.25 * ms THEN 'Paper'""" if low else ""
    return f"""
b AS (SELECT ID, {_INCOME} AS inc, {_AMOUNT_SUM} AS total, {_YEAR} AS yr FROM {source}),
m AS (SELECT avg(inc) AS mi, avg(total) AS ms FROM b),
seg AS (SELECT ID, yr, CASE
    WHEN yr IS NULL OR inc IS NULL OR total IS NULL THEN NULL
    WHEN inc > 69500 AND total > 1.5 * ms AND yr = '21' THEN 'Gold'
    WHEN inc > 69500 AND total > 1.5 * ms THEN 'Silver'{low_cases}
    END AS category FROM b, m)"""


CLASSIFY_SEGMENTS = "WITH " + _segments_sql("profiles_raw") + """
SELECT ID, category FROM seg WHERE category IS NOT NULL"""

_ID_LISTS = """
SELECT category, list_sort(list_distinct(list(ID))) AS ids FROM seg
WHERE category IN ({cats}) GROUP BY category"""

CUSTOMER_SEGMENTS = "WITH " + _segments_sql("profiles_raw") + \
    _ID_LISTS.format(cats="'Gold', 'Silver'")

SEGMENT_ID_BAGS = "WITH " + _segments_sql("profiles_raw") + """
SELECT category, list_reverse_sort(list(ID)) AS ids FROM seg
WHERE category IN ('Gold', 'Silver') GROUP BY category"""

LOW_VALUE_SEGMENTS = "WITH " + _segments_sql("profiles_raw") + \
    _ID_LISTS.format(cats="'Bronze', 'Paper'")

LOW_VALUE_SEGMENTS_STRICT = "WITH " + _segments_sql("profiles_raw", strict_paper=True) + \
    _ID_LISTS.format(cats="'Bronze', 'Paper'")


def _ranked_sql(source: str, age: str, id_key: str = "ID") -> str:
    return f"""
m AS (SELECT avg(MntWines) AS mw FROM {source}),
k AS (SELECT ID, {age} AS Age, Education, Marital_Status, Income, MntWines,
             {_INCOME} AS inc FROM {source}, m WHERE MntWines > 1.5 * mw)
SELECT rank() OVER (ORDER BY MntWines DESC, inc DESC NULLS LAST, {id_key} DESC) AS rank,
       ID, Age, Education, Marital_Status, Income, MntWines FROM k"""


TOP_WINE_SPENDERS = "WITH " + _ranked_sql("profiles_raw", "CAST(2022 - Year_Birth AS INTEGER)")
TOP_WINE_SPENDERS_TEXT_TIEBREAK = "WITH " + _ranked_sql(
    "profiles_raw", "CAST(2022 - Year_Birth AS INTEGER)", "CAST(ID AS VARCHAR)")

CLEAN_PROFILES = "WITH " + _CLEAN_CTES + "\nSELECT * FROM clean"

CLEAN_THEN_EDUCATION_COUNTS = "WITH " + _CLEAN_CTES + """
SELECT Education AS education_status, count(*) AS cnt FROM clean GROUP BY 1"""

CLEAN_THEN_TOP_WINE_SPENDERS = "WITH " + _CLEAN_CTES + "," + _ranked_sql("clean", "Age")

CLEAN_THEN_SEGMENTS = "WITH " + _CLEAN_CTES + "," + _segments_sql("clean", low=False) + \
    _ID_LISTS.format(cats="'Gold', 'Silver'")

REMOVE_INCOME_OUTLIERS = f"""
WITH f AS (SELECT quantile_cont({_INCOME}, 0.25) AS q1,
                  quantile_cont({_INCOME}, 0.75) AS q3 FROM profiles_raw)
SELECT profiles_raw.* FROM profiles_raw, f
WHERE Income > q1 - 1.5 * (q3 - q1) AND Income < q3 + 1.5 * (q3 - q1)
  AND NOT isnan(Income)"""

CLEANING_STAGE_COUNTS = "WITH " + _CLEAN_CTES + """
SELECT (SELECT count(*) FROM profiles_raw) AS raw_rows,
       (SELECT count(*) FROM prepared) AS after_nulls,
       (SELECT count(*) FROM inc) AS after_income,
       (SELECT count(*) FROM clean) AS after_age"""

CLEANING_REJECTS = f"""
WITH aged AS (SELECT {_CLEAN_COLS}, ({_COMPLETE}) AS ok FROM profiles_raw),
fi AS (SELECT quantile_cont(Income, 0.25) AS q1, quantile_cont(Income, 0.75) AS q3
       FROM aged WHERE ok),
flagged AS (SELECT aged.*, (Income > q1 - 1.5 * (q3 - q1) AND Income < q3 + 1.5 * (q3 - q1))
                   AS inc_ok FROM aged, fi),
fa AS (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3
       FROM flagged WHERE ok AND inc_ok)
SELECT ID, CASE WHEN NOT coalesce(ok, false) THEN 'null'
                WHEN NOT inc_ok THEN 'income'
                WHEN NOT (Age > q1 - 1.5 * (q3 - q1) AND Age < q3 + 1.5 * (q3 - q1)) THEN 'age'
           END AS stage
FROM flagged, fa WHERE stage IS NOT NULL"""

OUTLIER_FENCES_CHAINED = "WITH " + _CLEAN_CTES + """
SELECT 'Income' AS "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, (SELECT count(*) FROM prepared) AS rows_in,
       (SELECT count(*) FROM inc) AS rows_kept FROM fi
UNION ALL
SELECT 'Age', q1, q3, q3 - q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       (SELECT count(*) FROM inc), (SELECT count(*) FROM clean) FROM fa"""


def _describe(name: str, expr: str) -> str:
    return f"""
SELECT '{name}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM profiles_raw)"""


DESCRIBE_COLUMNS = _describe("Income", _INCOME) + "\nUNION ALL" + \
    _describe("Age", "2022 - Year_Birth")


def _boxplot(name: str) -> str:
    return f"""
SELECT '{name}' AS "column", q1, median, q3, lo AS lower_fence, hi AS upper_fence,
       (SELECT min({name}) FROM prepared WHERE {name} >= lo) AS whisker_low,
       (SELECT max({name}) FROM prepared WHERE {name} <= hi) AS whisker_high,
       (SELECT count(*) FROM prepared WHERE {name} < lo OR {name} > hi) AS outliers
FROM (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (
  SELECT quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.5) AS median,
         quantile_cont({name}, 0.75) AS q3 FROM prepared))"""


BOXPLOT_STATS = f"WITH prepared AS ({_PREPARED})" + _boxplot("Income") + \
    "\nUNION ALL" + _boxplot("Age")

LOAD_PROFILE_EXPORTS = "WITH " + _TYPED_CTES + "\nSELECT * FROM typed"

CLEAN_PROFILES_FROM_EXPORTS = "WITH " + _TYPED_CTES + "," + _CLEAN_FROM_TYPED + \
    "\nSELECT * FROM clean"

EXPORTS_TO_EDUCATION_COUNTS = "WITH " + _TYPED_CTES + "," + _CLEAN_FROM_TYPED + """
SELECT Education AS education_status, count(*) AS cnt FROM clean GROUP BY 1"""

EXPORTS_TO_TOP_WINE_SPENDERS = "WITH " + _TYPED_CTES + "," + _CLEAN_FROM_TYPED + "," + \
    _ranked_sql("clean", "Age")

EXPORTS_TO_SEGMENTS = "WITH " + _TYPED_CTES + "," + _CLEAN_FROM_TYPED + "," + \
    _segments_sql("clean", low=False) + _ID_LISTS.format(cats="'Gold', 'Silver'")

NULL_PROFILE_EXPORTS = "WITH " + _TYPED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM typed"
    for c in RAW_NAMES)

SPLIT_PROFILE_FIELDS = f"""
SELECT file_name, line_no, CAST(len(string_split(t, ';')) AS INTEGER) AS n_fields,
       string_split(t, ';') AS fields
FROM (SELECT file_name, line_no, {_TEXT} AS t FROM profile_lines)"""

SKIP_HEADER_LINES = """
SELECT file_name, line_no, line FROM profile_lines WHERE line_no > 1"""

EDUCATION_COUNTS_FROM_LINES = f"""
SELECT f[3] AS education_status, count(*) AS cnt
FROM (SELECT string_split({_TEXT}, ';') AS f FROM profile_lines WHERE line_no > 1)
WHERE len(f) >= 3 GROUP BY 1"""

EDUCATION_COUNTS_PER_FILE = "WITH " + _DATA_LINES + """
SELECT file_name, CASE WHEN f[3] <> '' THEN f[3] END AS education_status, count(*) AS cnt
FROM data GROUP BY 1, 2"""

WINE_PARTIALS_BY_FILE = "WITH " + _DATA_LINES + f"""
SELECT file_name, count(w) AS cnt, coalesce(sum(w), 0) AS total FROM (
  SELECT file_name, CASE WHEN regexp_full_match(f[10], '{_INT}')
                         THEN TRY_CAST(f[10] AS DOUBLE) END AS w FROM data)
GROUP BY file_name"""

EXPORT_FILE_SUMMARY = f"""
WITH l AS (SELECT file_name, line_no, line, {_TEXT} AS t FROM profile_lines),
c AS (SELECT *, CASE WHEN starts_with(split_part(t, ';', 1), chr(65279))
                     THEN substr(split_part(t, ';', 1), 2)
                     ELSE split_part(t, ';', 1) END = 'ID' AS hdr,
             t = '' AS blank, len(string_split(t, ';')) AS width FROM l)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE hdr) AS header_lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT hdr AND NOT blank AND width <> 31) AS bad_width_lines,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom
FROM c GROUP BY file_name"""


def _dec(i: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '{_DEC}') THEN TRY_CAST(f[{i}] AS DOUBLE) END"


_LINE_FIELDS = f"SELECT string_split({_TEXT}, ';') AS f FROM profile_lines"
_LINE_SUM = " + ".join(_dec(i) for i in range(10, 16))

MEANS_FROM_LINES = f"""
SELECT avg({_dec(10)}) AS mean_wine, avg({_dec(5)}) AS mean_income,
       avg({_LINE_SUM}) AS mean_total_spent FROM ({_LINE_FIELDS})"""

SEGMENTS_FROM_LINES = f"""
WITH l AS ({_LINE_FIELDS}),
m AS (SELECT avg({_dec(5)}) AS mi, avg({_LINE_SUM}) AS ms FROM l),
c AS (SELECT CASE WHEN regexp_full_match(f[1], '{_INT}') THEN TRY_CAST(f[1] AS BIGINT) END AS ID,
             {_dec(5)} AS inc, {_LINE_SUM} AS total,
             CASE WHEN len(string_split(f[8], '/')) >= 3
                  THEN string_split(f[8], '/')[3] END AS yr FROM l),
seg AS (SELECT ID, CASE
    WHEN yr IS NULL OR inc IS NULL OR total IS NULL OR ID IS NULL THEN NULL
    WHEN inc > 69500 AND total > 1.5 * ms AND yr = '21' THEN 'Gold'
    WHEN inc > 69500 AND total > 1.5 * ms THEN 'Silver' END AS category FROM c, m)
SELECT category, list_sort(list_distinct(list(ID))) AS ids FROM seg
WHERE category IS NOT NULL GROUP BY category"""

UNPARSEABLE_ROWS = f"""
WITH l AS (SELECT file_name, line_no, {_TEXT} AS t FROM profile_lines),
f AS (SELECT file_name, line_no, t, string_split(t, ';') AS f FROM l)
SELECT file_name, line_no, t AS line FROM f
WHERE NOT (len(f) >= 15 AND coalesce(regexp_full_match(f[1], '{_INT}'), false)
           AND coalesce(regexp_full_match(f[5], '{_DEC}'), false)
           AND """ + " AND ".join(
    f"coalesce(regexp_full_match(f[{i}], '{_DEC}'), false)" for i in range(10, 16)) + ")"

EDUCATION_COUNTS_STREAM = "WITH " + _DATA_LINES + """
SELECT CASE WHEN f[3] <> '' THEN f[3] END AS education_status, count(*) AS cnt
FROM data GROUP BY 1"""

WINE_MEAN_STREAM = "WITH " + _DATA_LINES + f"""
SELECT count(w) AS cnt, coalesce(sum(w), 0) AS total,
       CASE WHEN count(w) = 0 THEN NULL ELSE sum(w) / count(w) END AS mean FROM (
  SELECT CASE WHEN regexp_full_match(f[10], '{_INT}')
              THEN TRY_CAST(f[10] AS DOUBLE) END AS w FROM data)"""


SEGMENT_SIZES = "WITH " + _segments_sql("profiles_raw") + """
SELECT category, count(*) AS rows, count(DISTINCT ID) AS customers FROM seg
WHERE category IS NOT NULL GROUP BY category"""

COHORT_SEGMENT_COUNTS = "WITH " + _segments_sql("profiles_raw") + """
SELECT yr AS year, category, count(*) AS cnt FROM seg GROUP BY 1, 2"""

RESENT_EXPORT_LINES = f"""
WITH l AS (SELECT file_name, {_TEXT} AS t FROM profile_lines),
d AS (SELECT file_name, CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS line
      FROM l)
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM d WHERE line <> '' AND split_part(line, ';', 1) <> 'ID'
GROUP BY line HAVING count(*) > 1"""


REEXPORTED_CUSTOMERS = f"""
WITH r AS (SELECT ID, {_INCOME} AS inc, Recency AS rec, count(*) AS n FROM profiles_raw
           GROUP BY {", ".join(RAW_NAMES + EMPTY_TRAILING)})
SELECT ID, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, min(inc) AS min_income,
       max(inc) AS max_income, min(rec) AS min_recency, max(rec) AS max_recency
FROM r GROUP BY ID HAVING count(*) > 1"""



_TRACKED = ["Income", *AMOUNTS, "Recency"]
_DAY_TOKEN = r"regexp_extract(file_name, 'profiles_([0-9]{8})_', 1)"


def _spend(prefix: str) -> str:
    return " + ".join(f"CAST({prefix}{c} AS BIGINT)" for c in AMOUNTS)


REPEAT_CUSTOMER_CHANGES = "WITH " + _TYPED_CTES.replace(
    "FROM profile_lines", "FROM (FROM profile_lines UNION ALL BY NAME FROM profile_updates)") + f""",
dated AS (SELECT ID, CASE WHEN {_DAY_TOKEN} <> ''
                      THEN CAST(try_strptime({_DAY_TOKEN}, '%Y%m%d') AS DATE) END AS export_date,
                 file_name, line_no, {", ".join(_TRACKED)} FROM typed),
day AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY ID, export_date
                                       ORDER BY file_name DESC, line_no DESC) AS rn
          FROM dated WHERE ID IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT ID, export_date, lag(export_date) OVER w AS previous_date, row_number() OVER w AS nth,
                 {", ".join(_TRACKED)},
                 {", ".join(f"lag({c}) OVER w AS b_{c}" for c in _TRACKED)}
          FROM day WINDOW w AS (PARTITION BY ID ORDER BY export_date NULLS FIRST)),
diffs AS (SELECT *, list_filter([{", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM b_{c} THEN '{c}' END" for c in _TRACKED)}],
    lambda x: x IS NOT NULL) AS changed FROM pairs WHERE nth > 1)
SELECT ID, export_date, previous_date, changed, b_Income AS income_before,
       Income AS income_after, {_spend("b_")} AS spend_before, {_spend("")} AS spend_after,
       b_Recency AS recency_before, Recency AS recency_after
FROM diffs WHERE len(changed) > 0"""


LATEST_CUSTOMER_RECORDS = "WITH " + _TYPED_CTES + f""",
dated AS (SELECT *, CASE WHEN {_DAY_TOKEN} <> ''
                    THEN CAST(try_strptime({_DAY_TOKEN}, '%Y%m%d') AS DATE) END AS export_date
          FROM typed WHERE ID IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY export_date DESC NULLS LAST,
                                        file_name DESC, line_no DESC) AS rn,
                  count(*) OVER (PARTITION BY ID) AS lines FROM dated)
SELECT {", ".join(RAW_NAMES)}, export_date, file_name, line_no, lines FROM ranked WHERE rn = 1"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query whose result SQL can state."""
    return {
        "education_counts": EDUCATION_COUNTS,
        "spend_totals": SPEND_TOTALS,
        "spend_thresholds": SPEND_THRESHOLDS,
        "spend_partials_by_cohort": SPEND_PARTIALS_BY_COHORT,
        "merge_partial_means": MERGE_PARTIAL_MEANS,
        "partial_means_by_day": PARTIAL_MEANS_BY_DAY,
        "null_profile": NULL_PROFILE,
        "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
        "cohort_token_disagreements": COHORT_TOKEN_DISAGREEMENTS,
        "classify_segments": CLASSIFY_SEGMENTS,
        "customer_segments": CUSTOMER_SEGMENTS,
        "segment_id_bags": SEGMENT_ID_BAGS,
        "low_value_segments": LOW_VALUE_SEGMENTS,
        "low_value_segments_strict": LOW_VALUE_SEGMENTS_STRICT,
        "top_wine_spenders": TOP_WINE_SPENDERS,
        "top_wine_spenders_text_tiebreak": TOP_WINE_SPENDERS_TEXT_TIEBREAK,
        "clean_profiles": CLEAN_PROFILES,
        "clean_then_education_counts": CLEAN_THEN_EDUCATION_COUNTS,
        "clean_then_top_wine_spenders": CLEAN_THEN_TOP_WINE_SPENDERS,
        "clean_then_segments": CLEAN_THEN_SEGMENTS,
        "remove_income_outliers": REMOVE_INCOME_OUTLIERS,
        "cleaning_stage_counts": CLEANING_STAGE_COUNTS,
        "cleaning_rejects": CLEANING_REJECTS,
        "outlier_fences_chained": OUTLIER_FENCES_CHAINED,
        "describe_columns": DESCRIBE_COLUMNS,
        "boxplot_stats": BOXPLOT_STATS,
        "load_profile_exports": LOAD_PROFILE_EXPORTS,
        "clean_profiles_from_exports": CLEAN_PROFILES_FROM_EXPORTS,
        "exports_to_education_counts": EXPORTS_TO_EDUCATION_COUNTS,
        "exports_to_top_wine_spenders": EXPORTS_TO_TOP_WINE_SPENDERS,
        "exports_to_segments": EXPORTS_TO_SEGMENTS,
        "null_profile_exports": NULL_PROFILE_EXPORTS,
        "split_profile_fields": SPLIT_PROFILE_FIELDS,
        "skip_header_lines": SKIP_HEADER_LINES,
        "education_counts_from_lines": EDUCATION_COUNTS_FROM_LINES,
        "education_counts_per_file": EDUCATION_COUNTS_PER_FILE,
        "wine_partials_by_file": WINE_PARTIALS_BY_FILE,
        "export_file_summary": EXPORT_FILE_SUMMARY,
        "means_from_lines": MEANS_FROM_LINES,
        "segments_from_lines": SEGMENTS_FROM_LINES,
        "unparseable_rows": UNPARSEABLE_ROWS,
        "export_ingest_stream": LOAD_PROFILE_EXPORTS,
        "education_counts_stream": EDUCATION_COUNTS_STREAM,
        "wine_mean_stream": WINE_MEAN_STREAM,
        "segments_stream": CUSTOMER_SEGMENTS,
        "segment_sizes": SEGMENT_SIZES,
        "cohort_segment_counts": COHORT_SEGMENT_COUNTS,
        "resent_export_lines": RESENT_EXPORT_LINES,
        "reexported_customers": REEXPORTED_CUSTOMERS,
        "repeat_customer_changes": REPEAT_CUSTOMER_CHANGES,
        "latest_customer_records": LATEST_CUSTOMER_RECORDS,
    }
