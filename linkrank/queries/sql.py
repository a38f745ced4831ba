"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

from __future__ import annotations

_WHITESPACE = r"[ \t\n\x0B\f\r]"
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

GRAPH = """
links AS (SELECT src, dst, weight FROM edges WHERE dst IS NOT NULL AND src <> 0),
page_ids AS (
    SELECT id FROM (SELECT id FROM vertices UNION SELECT src FROM links UNION SELECT dst FROM links)
    WHERE id <> 0)"""

SAVED_RANKS = (
    "saved AS (SELECT id, rank FROM saved_ranks WHERE id <> 0 AND isfinite(rank))"
)

SHARES = f"""{GRAPH}, {SAVED_RANKS},
shares AS (
    SELECT src, dst, rank / count(*) OVER (PARTITION BY src) AS share
    FROM links LEFT JOIN saved ON id = src)"""

CHAINS = """
side AS (SELECT floor(sqrt(count(*)))::BIGINT AS k FROM vertices),
links AS (
    SELECT src, if(src % k = 0, 0, src + 1) AS dst
    FROM (SELECT k, unnest(generate_series(1, k * k)) AS src FROM side)),
page_ids AS (SELECT src AS id FROM links)"""

STORED_RECORDS = """
records AS (
    SELECT id, coalesce([link FOR link IN links IF link IS NOT NULL], []) AS targets,
           if(isfinite(rank), rank, 0) AS rank
    FROM adjacency WHERE id <> 0)"""

RECORD_GRAPH = """
links AS (SELECT id AS src, unnest(targets) AS dst, rank / len(targets) AS share FROM records),
page_ids AS (SELECT id FROM records UNION SELECT dst FROM links WHERE dst::VARCHAR <> '0')"""

JOINED_TARGETS = "coalesce(array_to_string(targets, ','), '') AS links"

RANK_TUPLES = rf"""
tuples AS (
    SELECT *, coalesce(id IS NOT NULL AND isfinite(rank), false) AS valid
    FROM (
        SELECT *, TRY_CAST(parts.id AS BIGINT) AS id, TRY_CAST(parts.rank AS DOUBLE) AS rank
        FROM (
            SELECT *, regexp_extract(
                line, '^{_WHITESPACE}*\((-?[0-9]+),({_DECIMAL})\){_WHITESPACE}*$', ['id', 'rank']) AS parts
            FROM rank_lines))),
run_ranks AS (
    SELECT run_no, id, arg_max(rank, line_id) AS rank, count(*) AS copies
    FROM tuples WHERE valid AND id <> 0 GROUP BY ALL)"""

CSV_FIELDS = f"""
csv_fields AS (
    SELECT file_name, [
        TRY_CAST(regexp_extract(field, '^{_WHITESPACE}*(-?[0-9]+){_WHITESPACE}*$', 1) AS BIGINT)
        FOR field IN string_split(line, ',')] AS fields
    FROM csv_lines)"""

CHANGES = """
changes AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src <> 0 AND dst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('add', 'remove')),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY src, dst) AS changes FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

LIVE_GRAPH = f"""{CHANGES},
links AS (
    SELECT src, dst, changed_at FROM latest WHERE op = 'add'
    UNION SELECT src, dst, NULL FROM edges ANTI JOIN latest USING (src, dst)
    WHERE dst IS NOT NULL AND src <> 0),
page_ids AS (
    SELECT id FROM (SELECT id FROM vertices UNION SELECT src FROM links UNION SELECT dst FROM links)
    WHERE id <> 0)"""


def text_records(id_type: str = "BIGINT") -> str:
    """Build CTEs parsing ``adjacency_lines`` into ``parsed`` (all rows) and ``valid_records``."""
    id_pattern = "-?[0-9]+" if id_type == "BIGINT" else r"[^\[\],]+"
    record_pattern = rf"{id_pattern},(\[({id_pattern}(,{id_pattern})*)?\],|({id_pattern},)*){_DECIMAL}"
    return f"""
pieces AS (
    SELECT line_id, file_name, unnest(found) AS piece, generate_subscripts(found, 1) AS position
    FROM (
        SELECT *, [piece FOR piece IN regexp_split_to_array(
            regexp_replace(line, ',{_WHITESPACE}+', ',', 'g'), '{_WHITESPACE}+') IF piece <> ''] AS found
        FROM adjacency_lines)),
parsed AS (
    SELECT *, coalesce(regexp_full_match(piece, '{record_pattern}') AND id::VARCHAR <> '0'
        AND isfinite(rank) AND list_count(targets) = len(targets), false) AS valid
    FROM (
        SELECT *, TRY_CAST(fields[1] AS {id_type}) AS id, TRY_CAST(fields[-1] AS DOUBLE) AS rank,
            [TRY_CAST(link AS {id_type}) FOR link IN fields[2:-2] IF link <> ''] AS targets
        FROM (SELECT *, string_split(translate(piece, '[]', ''), ',') AS fields FROM pieces))),
valid_records AS (SELECT * FROM parsed WHERE valid)"""


def walks(nodes_sql: str, edges_sql: str, iterations: int = 10) -> str:
    """Build CTEs ``step_1`` to ``step_<iterations>`` and final ``ranked`` for batched random walks.

    ``nodes_sql`` selects (walk, id, alpha, jump, start) and ``edges_sql`` selects
    (walk, src, dst, weight). Teleport weights (jump) are normalized to sum to 1 per walk, and a
    null initial rank (start) defaults to the teleport probability. Edges to missing nodes
    contribute to the dangling mass.
    """
    ctes = f"""
nodes AS MATERIALIZED (
    SELECT walk, id, alpha::DOUBLE AS alpha, opening,
           coalesce(jump / nullif(sum(jump) OVER (PARTITION BY walk), 0), 0) AS jump
    FROM ({nodes_sql}) AS given(walk, id, alpha, jump, opening)),
arcs AS MATERIALIZED (
    SELECT * FROM (
        SELECT walk, src, dst AS id, weight / sum(weight) OVER (PARTITION BY walk, src) AS part
        FROM ({edges_sql}) AS given(walk, src, dst, weight) WHERE weight > 0)
    SEMI JOIN nodes USING (walk, id)),
step_0 AS (SELECT walk, id, coalesce(opening, jump) AS rank FROM nodes),"""
    for step in range(1, iterations + 1):
        ctes += f"""
step_{step} AS MATERIALIZED (
    SELECT walk, id, {step} AS iteration, earlier, dangling,
           (1 - alpha) * jump + alpha * inflow AS damped, damped + alpha * dangling * jump AS rank
    FROM (
        SELECT walk, id, alpha, jump, rank AS earlier, coalesce(received, 0) AS inflow,
               sum(rank - coalesce(received, 0)) OVER (PARTITION BY walk) AS dangling
        FROM nodes JOIN step_{step - 1} USING (walk, id) LEFT JOIN (
            SELECT arcs.walk, arcs.id, sum(part * rank) AS received
            FROM arcs JOIN step_{step - 1} AS s ON s.walk = arcs.walk AND s.id = src
            GROUP BY ALL) USING (walk, id))),"""
    return f"{ctes}\nranked AS (SELECT * FROM step_{iterations})"


def ranking(iterations: int = 10, start: str | None = None) -> str:
    """Build :func:`walks` CTEs for standard PageRank on ``links`` and ``page_ids``.

    Initial ranks come from the ``start`` relation if given and are uniform otherwise.
    """
    nodes_sql = "SELECT 0, id, 0.85, 1, NULL FROM page_ids"
    if start:
        from_clause = f"page_ids LEFT JOIN {start} USING (id)"
        nodes_sql = f"SELECT 0, id, 0.85, 1, coalesce(rank, 0) FROM {from_clause}"
    return walks(nodes_sql, "SELECT 0, src, dst, 1 FROM links", iterations)


def all_steps(iterations: int) -> str:
    """Build a subquery that unions the rows from every iteration of :func:`walks`."""
    return (
        "("
        + " UNION ALL ".join(f"FROM step_{step}" for step in range(1, iterations + 1))
        + ")"
    )


def rounded(expr: str) -> str:
    """Build a SQL expression that rounds ``expr`` to eight significant digits."""
    return f"printf('%.7e', {expr})::DOUBLE"
