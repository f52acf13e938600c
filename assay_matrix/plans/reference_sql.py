"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a second, independent statement of what a job returns,
written over the stored tables registered as views under their own names.
The test suite runs both and compares the results; nothing in the library
executes these statements.
"""

# Activity codes: the strict (consensus) and the inclusive (bulk) rule.
_STRICT = "CAST(CASE WHEN outcome = 'Active' THEN 1 WHEN outcome = 'Inactive' THEN -1 ELSE 0 END AS INTEGER)"
_INCL = "CAST(CASE WHEN outcome IN ('Active', 'Probe') THEN 1 WHEN outcome = 'Inactive' THEN -1 ELSE 0 END AS INTEGER)"
# Null counts as one label of its own.
_N_LABELS = "(count(DISTINCT outcome) + max(CASE WHEN outcome IS NULL THEN 1 ELSE 0 END))"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


_CID_OF = "CASE WHEN regexp_full_match(identifier, '[0-9]+') THEN TRY_CAST(identifier AS BIGINT) END"

_CLEAN = f"""clean AS (
  SELECT list_id, pos, t AS identifier,
         CASE WHEN ty IN ('cas', 'casrn') THEN 'name' WHEN ty = 'canonical smiles' THEN 'smiles' ELSE ty END AS id_type
  FROM (SELECT list_id, pos, {_trim('identifier')} AS t, lower({_trim('id_type')}) AS ty FROM roster_entries)
  WHERE t IS NOT NULL AND t <> '')"""

_CID_ENTRIES = f"""ent AS (SELECT list_id, pos, identifier, {_CID_OF} AS cid FROM clean WHERE id_type = 'cid'),
named AS (SELECT DISTINCT list_id, cid FROM ent WHERE cid IS NOT NULL)"""

_LOOKUP = f"""texts AS (SELECT DISTINCT list_id, id_type, identifier FROM clean),
syn AS (SELECT DISTINCT id_type, identifier, cid FROM compound_synonyms),
recs AS (SELECT * FROM assay_results WHERE cid IS NOT NULL),
direct AS (
  SELECT list_id, identifier, {_CID_OF} AS cid FROM texts WHERE id_type = 'cid'
  UNION ALL
  SELECT t.list_id, t.identifier, s.cid FROM texts t JOIN syn s ON s.id_type = t.id_type AND s.identifier = t.identifier
  WHERE t.id_type IN ('name', 'inchikey', 'smiles')),
direct_found AS (SELECT DISTINCT list_id, identifier FROM direct WHERE cid IN (SELECT cid FROM recs)),
prefixed AS (
  SELECT t.list_id, t.identifier, s.cid FROM texts t JOIN syn s ON s.id_type = 'name' AND s.identifier = 'CAS-' || t.identifier
  WHERE t.id_type = 'name'
    AND NOT EXISTS (SELECT 1 FROM direct_found f WHERE f.list_id = t.list_id AND f.identifier = t.identifier)),
resolved AS (
  SELECT DISTINCT d.list_id, d.identifier, d.cid FROM direct d
  JOIN direct_found f ON f.list_id = d.list_id AND f.identifier = d.identifier
  UNION
  SELECT list_id, identifier, cid FROM prefixed),
pooled AS (
  SELECT r.list_id, r.identifier, x.cid, x.aid, x.outcome, x.batch_id, x.line_no
  FROM resolved r JOIN recs x ON x.cid = r.cid),
found AS (SELECT DISTINCT list_id, identifier FROM pooled)"""

ENCODED_OUTCOMES_SQL = f"""
SELECT aid, cid, batch_id, line_no, outcome, {_STRICT} AS strict_code, {_INCL} AS inclusive_code
FROM assay_results"""

FIRST_OUTCOME_SQL = """
SELECT cid, aid, outcome, CAST(n AS BIGINT) AS n_records FROM (
  SELECT cid, aid, outcome,
         row_number() OVER (PARTITION BY cid, aid ORDER BY batch_id, line_no) AS rn,
         count(*) OVER (PARTITION BY cid, aid) AS n
  FROM assay_results WHERE cid IS NOT NULL)
WHERE rn = 1"""

REPLICATE_CONFLICTS_SQL = f"""
SELECT cid, aid, CAST(count(*) AS BIGINT) AS n_records, CAST({_N_LABELS} AS BIGINT) AS n_labels
FROM assay_results WHERE cid IS NOT NULL
GROUP BY cid, aid HAVING {_N_LABELS} >= 2"""

CONSENSUS_CELLS_SQL = f"""
SELECT cid, aid, CAST(CASE WHEN min(s) = max(s) THEN min(s) ELSE 0 END AS INTEGER) AS value
FROM (SELECT cid, aid, {_STRICT} AS s FROM assay_results WHERE cid IS NOT NULL)
GROUP BY cid, aid"""

CONSENSUS_CELLS_AS_WRITTEN_SQL = f"""
WITH r AS (
  SELECT cid, aid, batch_id, line_no, outcome, {_STRICT} AS s,
         row_number() OVER (PARTITION BY cid, aid ORDER BY batch_id, line_no) AS rn
  FROM assay_results WHERE cid IS NOT NULL),
later AS (
  SELECT cid, aid, row_number() OVER (PARTITION BY cid, outcome ORDER BY batch_id, line_no) AS k
  FROM r WHERE rn > 1),
checked AS (SELECT DISTINCT cid, aid FROM later WHERE k = 1),
pairs AS (
  SELECT cid, aid, max(CASE WHEN rn = 1 THEN s END) AS first_s, {_N_LABELS} AS nl
  FROM r GROUP BY cid, aid)
SELECT p.cid, p.aid,
       CAST(CASE WHEN c.cid IS NOT NULL AND p.nl >= 2 THEN 0 ELSE p.first_s END AS INTEGER) AS value
FROM pairs p LEFT JOIN checked c ON c.cid = p.cid AND c.aid = p.aid"""

BULK_CELLS_SQL = f"""
SELECT cid, aid, CAST(max(i) AS DOUBLE) AS value, bool_or(i = 1) AS any_active
FROM (SELECT cid, aid, {_INCL} AS i FROM assay_results WHERE cid IS NOT NULL)
GROUP BY cid, aid"""

REPLICATE_SUMMARY_SQL = f"""
SELECT cid, aid, CAST(count(*) AS BIGINT) AS n_records,
       CAST(min(i) AS DOUBLE) AS min, CAST(max(i) AS DOUBLE) AS max, CAST(sum(i) AS DOUBLE) AS total,
       CAST(avg(i) AS DOUBLE) AS mean, CAST(median(i) AS DOUBLE) AS median,
       CAST(arg_min(i, batch_id * 1000000000 + line_no) AS DOUBLE) AS first,
       CAST(arg_max(i, batch_id * 1000000000 + line_no) AS DOUBLE) AS last,
       CAST(count(DISTINCT i) AS BIGINT) AS n_distinct,
       CAST(stddev_samp(i) AS DOUBLE) AS std, CAST(var_samp(i) AS DOUBLE) AS variance
FROM (SELECT cid, aid, batch_id, line_no, {_INCL} AS i FROM assay_results WHERE cid IS NOT NULL)
GROUP BY cid, aid"""

ANNOTATE_REPLICATES_SQL = f"""
SELECT aid, cid, batch_id, line_no, i AS code,
       CAST(avg(i) OVER (PARTITION BY cid, aid) AS DOUBLE) AS merged,
       CAST(max(i) OVER (PARTITION BY cid, aid) AS INTEGER) AS pair_max
FROM (SELECT *, {_INCL} AS i FROM assay_results WHERE cid IS NOT NULL)"""

_BULK_DUMP_CELLS = f"""cells AS (
  SELECT cid, aid, CAST(max(i) AS DOUBLE) AS value, bool_or(i = 1) AS a
  FROM (SELECT cid, aid, {_INCL} AS i FROM assay_results WHERE cid IS NOT NULL) GROUP BY cid, aid)"""

_CONSENSUS_DUMP_CELLS = f"""cells AS (
  SELECT cid, aid, CAST(CASE WHEN min(s) = max(s) THEN min(s) ELSE 0 END AS INTEGER) AS value
  FROM (SELECT cid, aid, {_STRICT} AS s FROM assay_results WHERE cid IS NOT NULL) GROUP BY cid, aid)"""

ASSAY_ACTIVE_COUNTS_SQL = f"""
WITH {_BULK_DUMP_CELLS}
SELECT aid, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS n_active, CAST(count(*) AS BIGINT) AS n_compounds
FROM cells GROUP BY aid"""

ASSAY_RESOLVED_ACTIVE_COUNTS_SQL = f"""
WITH {_CONSENSUS_DUMP_CELLS}
SELECT aid, CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS n_active, CAST(count(*) AS BIGINT) AS n_compounds
FROM cells GROUP BY aid"""

KEPT_CONSENSUS_CELLS_SQL = f"""
WITH {_CONSENSUS_DUMP_CELLS},
counts AS (SELECT aid, CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS n_active FROM cells GROUP BY aid)
SELECT c.cid, c.aid, c.value, k.n_active FROM cells c JOIN counts k ON k.aid = c.aid WHERE k.n_active >= 10"""

RULE_DISAGREEMENTS_SQL = f"""
SELECT * FROM (
  SELECT cid, aid, CAST(CASE WHEN min(s) = max(s) THEN min(s) ELSE 0 END AS INTEGER) AS consensus,
         CAST(max(i) AS INTEGER) AS bulk
  FROM (SELECT cid, aid, {_STRICT} AS s, {_INCL} AS i FROM assay_results WHERE cid IS NOT NULL)
  GROUP BY cid, aid)
WHERE consensus <> bulk"""

BULK_MATRIX_CELLS_SQL = f"""
WITH {_BULK_DUMP_CELLS},
kept AS (SELECT aid FROM cells GROUP BY aid HAVING count(*) FILTER (WHERE a) >= 10)
SELECT cid, aid, value FROM cells WHERE aid IN (SELECT aid FROM kept)"""

RESTRICT_ASSAYS_SQL = """
SELECT * FROM assay_results WHERE aid IN (SELECT aid FROM assays WHERE aid % 2 = 1)"""

LABEL_AUDIT_SQL = """
SELECT outcome, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT aid) AS BIGINT) AS n_assays
FROM assay_results
WHERE outcome IS NULL OR outcome NOT IN ('Active', 'Inactive', 'Inconclusive', 'Unspecified', 'Probe')
GROUP BY outcome"""

ASSAY_CONFLICT_RATES_SQL = f"""
SELECT aid, CAST(count(*) AS BIGINT) AS n_compounds,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS n_replicated,
       CAST(count(*) FILTER (WHERE nl >= 2) AS BIGINT) AS n_conflicting
FROM (SELECT cid, aid, count(*) AS n, {_N_LABELS} AS nl FROM assay_results WHERE cid IS NOT NULL GROUP BY cid, aid)
GROUP BY aid"""

REPEATED_DELIVERIES_SQL = """
SELECT batch_id, CAST(max(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT batch_id, line_no, count(*) AS n FROM assay_results GROUP BY batch_id, line_no)
GROUP BY batch_id HAVING max(n) > 1"""

SYNONYM_AMBIGUITY_SQL = """
SELECT id_type, identifier, CAST(count(*) AS BIGINT) AS n_cids, list(cid ORDER BY cid) AS cids
FROM (SELECT DISTINCT id_type, identifier, cid FROM compound_synonyms)
GROUP BY id_type, identifier HAVING count(*) >= 2"""

CLEAN_ROSTER_SQL = f"""
WITH {_CLEAN}
SELECT list_id, pos, identifier, id_type FROM clean"""

NORMALIZE_ID_TYPE_SQL = f"""
SELECT list_id, raw_type,
       CASE WHEN ty IN ('cas', 'casrn') THEN 'name' WHEN ty = 'canonical smiles' THEN 'smiles' ELSE ty END AS id_type,
       ty = 'cid' AS bulk_accepted, n_entries
FROM (SELECT list_id, min(id_type) AS raw_type, lower({_trim('min(id_type)')}) AS ty,
             CAST(count(*) AS BIGINT) AS n_entries
      FROM roster_entries GROUP BY list_id)"""

LOOKUP_OUTCOMES_SQL = f"""
WITH {_CLEAN},
texts AS (SELECT DISTINCT list_id, id_type, identifier FROM clean WHERE id_type IN ('name', 'inchikey', 'smiles')),
syn AS (SELECT DISTINCT id_type, identifier, cid FROM compound_synonyms)
SELECT t.list_id, t.identifier, r.cid, r.aid, r.sid, r.outcome, r.batch_id, r.line_no
FROM texts t JOIN syn s ON s.id_type = t.id_type AND s.identifier = t.identifier
JOIN assay_results r ON r.cid = s.cid"""

CAS_FALLBACK_LOOKUP_SQL = f"""
WITH {_CLEAN},
texts AS (SELECT DISTINCT list_id, identifier FROM clean WHERE id_type = 'name'),
syn AS (SELECT DISTINCT id_type, identifier, cid FROM compound_synonyms WHERE id_type = 'name'),
direct_found AS (
  SELECT DISTINCT t.list_id, t.identifier FROM texts t JOIN syn s ON s.identifier = t.identifier
  WHERE s.cid IN (SELECT cid FROM assay_results WHERE cid IS NOT NULL)),
per_cid AS (SELECT cid, count(*) AS n FROM assay_results WHERE cid IS NOT NULL GROUP BY cid)
SELECT DISTINCT t.list_id, t.identifier, s.cid, CAST(coalesce(p.n, 0) AS BIGINT) AS n_records
FROM texts t JOIN syn s ON s.identifier = 'CAS-' || t.identifier
LEFT JOIN per_cid p ON p.cid = s.cid
WHERE NOT EXISTS (SELECT 1 FROM direct_found f WHERE f.list_id = t.list_id AND f.identifier = t.identifier)"""

IDENTIFIER_RESOLUTION_SQL = f"""
WITH {_CLEAN},
texts AS (SELECT list_id, id_type, identifier, count(*) AS n_entries FROM clean GROUP BY ALL),
syn AS (SELECT DISTINCT id_type, identifier, cid FROM compound_synonyms),
per_cid AS (SELECT cid, count(*) AS n FROM assay_results WHERE cid IS NOT NULL GROUP BY cid),
direct AS (
  SELECT list_id, identifier, {_CID_OF} AS cid FROM texts WHERE id_type = 'cid'
  UNION
  SELECT t.list_id, t.identifier, s.cid FROM texts t JOIN syn s ON s.id_type = t.id_type AND s.identifier = t.identifier
  WHERE t.id_type IN ('name', 'inchikey', 'smiles')),
prefixed AS (
  SELECT DISTINCT t.list_id, t.identifier, s.cid FROM texts t
  JOIN syn s ON s.id_type = 'name' AND s.identifier = 'CAS-' || t.identifier WHERE t.id_type = 'name'),
d AS (SELECT list_id, identifier, count(DISTINCT d.cid) AS n_cids, coalesce(sum(p.n), 0) AS n_records
      FROM direct d LEFT JOIN per_cid p ON p.cid = d.cid WHERE d.cid IS NOT NULL GROUP BY ALL),
x AS (SELECT list_id, identifier, count(DISTINCT x.cid) AS n_cids, coalesce(sum(p.n), 0) AS n_records
      FROM prefixed x LEFT JOIN per_cid p ON p.cid = x.cid GROUP BY ALL)
SELECT t.list_id, t.identifier,
       CASE WHEN d.n_records > 0 THEN 'direct' WHEN x.n_records > 0 THEN 'prefixed' ELSE 'skipped' END AS route,
       CAST(CASE WHEN d.n_records > 0 THEN d.n_cids WHEN x.n_records > 0 THEN x.n_cids ELSE 0 END AS BIGINT) AS n_cids,
       CAST(CASE WHEN d.n_records > 0 THEN d.n_records WHEN x.n_records > 0 THEN x.n_records ELSE 0 END AS BIGINT) AS n_records,
       CAST(t.n_entries AS BIGINT) AS n_entries
FROM texts t
LEFT JOIN d ON d.list_id = t.list_id AND d.identifier = t.identifier
LEFT JOIN x ON x.list_id = t.list_id AND x.identifier = t.identifier"""

BULK_EXTRACT_SQL = f"""
WITH {_CLEAN}, {_CID_ENTRIES}
SELECT n.list_id, r.aid, r.sid, r.cid, r.outcome, r.activity_value, r.activity_name, r.target_accession,
       r.batch_id, r.line_no, r.retrieved_at
FROM named n JOIN assay_results r ON r.cid = n.cid"""


def _bulk_roster_matrix(reducer: str = "max(i)", restriction: str = "") -> str:
    return f"""
WITH {_CLEAN}, {_CID_ENTRIES},
ex AS (SELECT n.list_id, r.cid, r.aid, r.batch_id, r.line_no, {_INCL} AS i
       FROM named n JOIN assay_results r ON r.cid = n.cid {restriction}),
cells AS (SELECT list_id, cid, aid, CAST({reducer} AS DOUBLE) AS value, bool_or(i = 1) AS a FROM ex GROUP BY ALL),
kept AS (SELECT list_id, aid FROM cells GROUP BY ALL HAVING count(*) FILTER (WHERE a) >= 10)
SELECT e.list_id, e.pos, e.identifier, k.aid, CAST(coalesce(c.value, 0) AS DOUBLE) AS value
FROM ent e JOIN kept k ON k.list_id = e.list_id
LEFT JOIN cells c ON c.list_id = e.list_id AND c.cid = e.cid AND c.aid = k.aid"""


BULK_ROSTER_MATRIX_SQL = _bulk_roster_matrix()
BULK_MATRIX_MEAN_SQL = _bulk_roster_matrix("avg(i)")
BULK_MATRIX_RESTRICTED_SQL = _bulk_roster_matrix(
    "max(i)", "WHERE r.aid IN (SELECT aid FROM assays WHERE aid % 2 = 1)"
)
# The matrix of all records against that of the records retrieved before 2026.
MATRIX_CHANGES_SQL = f"""
SELECT list_id, pos, identifier, aid, o.value AS old_value, n.value AS new_value
FROM ({_bulk_roster_matrix("max(i)", "WHERE r.retrieved_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'")}) o
FULL JOIN ({BULK_ROSTER_MATRIX_SQL}) n USING (list_id, pos, identifier, aid)
WHERE o.value IS DISTINCT FROM n.value"""

# Most frequent code of a pair, ties to the higher code.
CUSTOM_REDUCER_MATRIX_SQL = _bulk_roster_matrix(
    "(SELECT 0)"
).replace(
    "cells AS (SELECT list_id, cid, aid, CAST((SELECT 0) AS DOUBLE) AS value, bool_or(i = 1) AS a FROM ex GROUP BY ALL)",
    """freq AS (SELECT list_id, cid, aid, i, count(*) AS f FROM ex GROUP BY ALL),
cells AS (SELECT list_id, cid, aid, CAST(arg_max(i, f * 10 + i + 1) AS DOUBLE) AS value, bool_or(i = 1) AS a
          FROM freq GROUP BY ALL)""",
)

LIST_ASSAY_COUNTS_SQL = f"""
WITH {_CLEAN}, {_CID_ENTRIES},
cells AS (SELECT n.list_id, r.cid, r.aid, bool_or({_INCL} = 1) AS a
          FROM named n JOIN assay_results r ON r.cid = n.cid GROUP BY ALL)
SELECT list_id, aid, CAST(count(*) AS BIGINT) AS n_compounds, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS n_active,
       count(*) FILTER (WHERE a) >= 10 AS kept
FROM cells GROUP BY ALL"""

ROSTER_ALIGNED_MATRIX_SQL = f"""
WITH {_CLEAN}, {_CID_ENTRIES}, {_BULK_DUMP_CELLS},
kept AS (SELECT aid FROM cells GROUP BY aid HAVING count(*) FILTER (WHERE a) >= 10)
SELECT e.list_id, e.pos, e.identifier, k.aid, CAST(coalesce(c.value, 0) AS DOUBLE) AS value
FROM ent e CROSS JOIN kept k LEFT JOIN cells c ON c.cid = e.cid AND c.aid = k.aid"""


def _consensus_roster_matrix(as_written: bool = False) -> str:
    if as_written:
        cells = f"""r AS (
  SELECT list_id, identifier, aid, batch_id, line_no, outcome, {_STRICT} AS s,
         row_number() OVER (PARTITION BY list_id, identifier, aid ORDER BY batch_id, line_no) AS rn
  FROM pooled),
later AS (
  SELECT list_id, identifier, aid,
         row_number() OVER (PARTITION BY list_id, identifier, outcome ORDER BY batch_id, line_no) AS k
  FROM r WHERE rn > 1),
checked AS (SELECT DISTINCT list_id, identifier, aid FROM later WHERE k = 1),
pairs AS (SELECT list_id, identifier, aid, max(CASE WHEN rn = 1 THEN s END) AS first_s, {_N_LABELS} AS nl
          FROM r GROUP BY ALL),
cells AS (
  SELECT p.list_id, p.identifier, p.aid,
         CASE WHEN c.aid IS NOT NULL AND p.nl >= 2 THEN 0 ELSE p.first_s END AS value
  FROM pairs p LEFT JOIN checked c ON c.list_id = p.list_id AND c.identifier = p.identifier AND c.aid = p.aid)"""
    else:
        cells = f"""cells AS (
  SELECT list_id, identifier, aid, CASE WHEN min(s) = max(s) THEN min(s) ELSE 0 END AS value
  FROM (SELECT list_id, identifier, aid, {_STRICT} AS s FROM pooled) GROUP BY ALL)"""
    return f"""
WITH {_CLEAN}, {_LOOKUP}, {cells},
kept AS (SELECT list_id, aid FROM cells GROUP BY ALL HAVING count(*) FILTER (WHERE value > 0) >= 10)
SELECT c.list_id, c.pos, c.identifier, k.aid, CAST(coalesce(x.value, 0) AS DOUBLE) AS value
FROM clean c JOIN found f ON f.list_id = c.list_id AND f.identifier = c.identifier
JOIN kept k ON k.list_id = c.list_id
LEFT JOIN cells x ON x.list_id = c.list_id AND x.identifier = c.identifier AND x.aid = k.aid"""


CONSENSUS_MATRIX_SQL = _consensus_roster_matrix()
CONSENSUS_MATRIX_AS_WRITTEN_SQL = _consensus_roster_matrix(as_written=True)

CONSENSUS_SKIPPED_SQL = f"""
WITH {_CLEAN}, {_LOOKUP}
SELECT c.list_id, c.pos, c.identifier, 'not_found' AS reason FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.list_id = c.list_id AND f.identifier = c.identifier)"""

ASSAY_MAJOR_PROFILES_SQL = f"""
WITH {_CLEAN}, {_LOOKUP},
ranked AS (
  SELECT list_id, identifier, aid, outcome,
         row_number() OVER (PARTITION BY list_id, identifier, aid ORDER BY batch_id, line_no) AS rn
  FROM pooled),
pairs AS (
  SELECT list_id, identifier, aid,
         CASE WHEN {_N_LABELS} = 1 THEN max(CASE WHEN rn = 1 THEN outcome END) ELSE '0' END AS label
  FROM ranked GROUP BY ALL),
tested AS (SELECT DISTINCT list_id, aid FROM pairs)
SELECT t.list_id, t.aid, f.identifier, p.label
FROM tested t JOIN found f ON f.list_id = t.list_id
LEFT JOIN pairs p ON p.list_id = t.list_id AND p.identifier = f.identifier AND p.aid = t.aid"""

_CONSENSUS_LIST_CELLS = f"""cells AS (
  SELECT list_id, identifier, aid, CASE WHEN min(s) = max(s) THEN min(s) ELSE 0 END AS value
  FROM (SELECT list_id, identifier, aid, {_STRICT} AS s FROM pooled) GROUP BY ALL),
kept AS (SELECT list_id, aid FROM cells GROUP BY ALL HAVING count(*) FILTER (WHERE value > 0) >= 10),
fp AS (SELECT c.list_id, c.identifier, min(c.pos) AS first_pos FROM clean c
       JOIN found f ON f.list_id = c.list_id AND f.identifier = c.identifier GROUP BY ALL),
items AS (SELECT list_id, identifier, row_number() OVER (PARTITION BY list_id ORDER BY first_pos, identifier) AS no FROM fp),
dense AS (
  SELECT i.list_id, i.identifier, i.no, k.aid, CAST(coalesce(x.value, 0) AS DOUBLE) AS v
  FROM items i JOIN kept k ON k.list_id = i.list_id
  LEFT JOIN cells x ON x.list_id = i.list_id AND x.identifier = i.identifier AND x.aid = k.aid)"""

# Euclidean distance of consensus profiles, directly as the root of summed squares.
COMPOUND_DISTANCES_SQL = f"""
WITH {_CLEAN}, {_LOOKUP}, {_CONSENSUS_LIST_CELLS},
d AS (SELECT a.list_id, a.no AS ln, b.no AS rn, sum((a.v - b.v) * (a.v - b.v)) AS s
      FROM dense a JOIN dense b ON a.list_id = b.list_id AND a.aid = b.aid AND a.no < b.no GROUP BY ALL)
SELECT a.list_id, a.identifier AS "left", b.identifier AS "right", sqrt(coalesce(d.s, 0)) AS distance
FROM items a JOIN items b ON a.list_id = b.list_id AND a.no < b.no
LEFT JOIN d ON d.list_id = a.list_id AND d.ln = a.no AND d.rn = b.no"""

ASSAY_DISTANCES_SQL = f"""
WITH {_CLEAN}, {_LOOKUP}, {_CONSENSUS_LIST_CELLS}
SELECT a.list_id, a.aid AS "left", b.aid AS "right", sqrt(sum((a.v - b.v) * (a.v - b.v))) AS distance
FROM dense a JOIN dense b ON a.list_id = b.list_id AND a.no = b.no AND a.aid < b.aid
GROUP BY ALL"""

DUMP_ASSAY_DISTANCES_SQL = f"""
WITH {_BULK_DUMP_CELLS},
kept AS (SELECT aid FROM cells GROUP BY aid HAVING count(*) FILTER (WHERE a) >= 10),
kc AS (SELECT cid, aid, value FROM cells WHERE aid IN (SELECT aid FROM kept)),
pairs AS (SELECT k1.aid AS l, k2.aid AS r FROM kept k1 JOIN kept k2 ON k1.aid < k2.aid),
x AS (SELECT p.l, p.r, c.cid,
             sum(CASE WHEN c.aid = p.l THEN c.value ELSE 0 END) AS va,
             sum(CASE WHEN c.aid = p.r THEN c.value ELSE 0 END) AS vb
      FROM pairs p JOIN kc c ON c.aid = p.l OR c.aid = p.r GROUP BY ALL)
SELECT l AS "left", r AS "right", sqrt(sum((va - vb) * (va - vb))) AS distance FROM x GROUP BY ALL"""

# Texts are converted by the synonym table alone; compounds without records stay.
CONVERTED_PROFILE_SQL = f"""
WITH {_CLEAN},
texts AS (SELECT DISTINCT list_id, id_type, identifier FROM clean WHERE id_type IN ('name', 'inchikey', 'smiles')),
direct AS (SELECT DISTINCT t.list_id, t.identifier, s.cid FROM texts t JOIN compound_synonyms s USING (id_type, identifier)),
named AS (
  SELECT * FROM direct
  UNION ALL
  SELECT DISTINCT t.list_id, t.identifier, s.cid
  FROM texts t JOIN compound_synonyms s ON t.id_type = 'name' AND s.id_type = 'name' AND s.identifier = 'CAS-' || t.identifier
  WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.list_id = t.list_id AND d.identifier = t.identifier)),
cells AS (
  SELECT n.list_id, n.cid, r.aid, max({_INCL}) AS v
  FROM (SELECT DISTINCT list_id, cid FROM named) n JOIN assay_results r USING (cid) GROUP BY ALL),
kept AS (SELECT list_id, aid FROM cells WHERE v = 1 GROUP BY ALL HAVING count(*) >= 10)
SELECT c.list_id, c.pos, c.identifier, n.cid, k.aid, CAST(coalesce(x.v, 0) AS DOUBLE) AS value
FROM clean c JOIN named n USING (list_id, identifier) JOIN kept k USING (list_id)
LEFT JOIN cells x ON x.list_id = c.list_id AND x.cid = n.cid AND x.aid = k.aid"""

MATRIX_FROM_LABELS_SQL = f"""
WITH labels AS ({ASSAY_MAJOR_PROFILES_SQL}),
kept AS (SELECT list_id, aid FROM labels WHERE label = 'Active' GROUP BY ALL HAVING count(*) >= 10)
SELECT list_id, identifier, aid, CAST(CASE label WHEN 'Active' THEN 1 WHEN 'Inactive' THEN -1 ELSE 0 END AS DOUBLE) AS value
FROM labels JOIN kept USING (list_id, aid)"""

# Every asked compound against every other one.
NEAREST_PROFILES_SQL = f"""
WITH {_CLEAN}, {_CID_ENTRIES}, {_BULK_DUMP_CELLS},
kept AS (SELECT aid FROM cells GROUP BY aid HAVING count(*) FILTER (WHERE a) >= 10),
kc AS (SELECT cid, aid, value FROM cells WHERE aid IN (SELECT aid FROM kept)),
norms AS (SELECT cid, sum(value * value) AS n FROM kc GROUP BY cid),
asked AS (SELECT * FROM norms WHERE cid IN (SELECT cid FROM ent)),
dots AS (SELECT a.cid AS q, b.cid AS c, sum(a.value * b.value) AS d
         FROM kc a JOIN kc b USING (aid) WHERE a.value <> 0 AND b.value <> 0 AND a.cid IN (SELECT cid FROM asked) GROUP BY ALL)
SELECT a.cid, CAST(row_number() OVER w AS INTEGER) AS rank, b.cid AS neighbour_cid, sqrt(a.n + b.n - 2 * coalesce(d.d, 0)) AS distance
FROM asked a JOIN norms b ON a.cid <> b.cid LEFT JOIN dots d ON d.q = a.cid AND d.c = b.cid
WINDOW w AS (PARTITION BY a.cid ORDER BY a.n + b.n - 2 * coalesce(d.d, 0), b.cid)
QUALIFY row_number() OVER w <= 10"""

# Queries answered by each statement above.
REFERENCE_SQL = {
    "encoded_outcomes": ENCODED_OUTCOMES_SQL,
    "first_outcome": FIRST_OUTCOME_SQL,
    "replicate_conflicts": REPLICATE_CONFLICTS_SQL,
    "consensus_cells": CONSENSUS_CELLS_SQL,
    "consensus_cells_as_written": CONSENSUS_CELLS_AS_WRITTEN_SQL,
    "bulk_cells": BULK_CELLS_SQL,
    "replicate_summary": REPLICATE_SUMMARY_SQL,
    "annotate_replicates": ANNOTATE_REPLICATES_SQL,
    "assay_active_counts": ASSAY_ACTIVE_COUNTS_SQL,
    "assay_resolved_active_counts": ASSAY_RESOLVED_ACTIVE_COUNTS_SQL,
    "kept_consensus_cells": KEPT_CONSENSUS_CELLS_SQL,
    "rule_disagreements": RULE_DISAGREEMENTS_SQL,
    "restrict_assays": RESTRICT_ASSAYS_SQL,
    "label_audit": LABEL_AUDIT_SQL,
    "assay_conflict_rates": ASSAY_CONFLICT_RATES_SQL,
    "repeated_deliveries": REPEATED_DELIVERIES_SQL,
    "synonym_ambiguity": SYNONYM_AMBIGUITY_SQL,
    "clean_roster": CLEAN_ROSTER_SQL,
    "normalize_id_type": NORMALIZE_ID_TYPE_SQL,
    "lookup_outcomes": LOOKUP_OUTCOMES_SQL,
    "cas_fallback_lookup": CAS_FALLBACK_LOOKUP_SQL,
    "identifier_resolution": IDENTIFIER_RESOLUTION_SQL,
    "matrix_changes_since": MATRIX_CHANGES_SQL,
    "consensus_matrix": CONSENSUS_MATRIX_SQL,
    "consensus_matrix_as_written": CONSENSUS_MATRIX_AS_WRITTEN_SQL,
    "consensus_skipped": CONSENSUS_SKIPPED_SQL,
    "assay_major_profiles": ASSAY_MAJOR_PROFILES_SQL,
}
