"""Reference SQL for DuckDB that states what some jobs return, used to test them.

Each `<job>.sql` file beside the jobs is one query over the raw tables
(registered as views under their names). Shared pieces are written once as
`{name}` placeholders (see BLOCKS), `{block(ARG)}` placeholders (see
PARAM_BLOCKS) and `{key(x)}` / `{fold(x)}` calls, which expand to the
key-normalization and value-folding expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Outer white space (space, tab, LF, CR, NUL, VT) and the ASCII alphabets, as SQL literals.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

# Item categories of the material entity.
_MATERIAL = "('RM','HW','LN','TH','GL','PK','FB','ZP','BT','LB','ST','FM','EL')"

BLOCKS = {
    # Every fetch with its record count when good (status 200 and a JSON array body).
    "page_fetch": """(
        SELECT fetch_id, entity, skip, http_status, fetched_at, body,
               CASE WHEN http_status = 200 AND json_valid(body)
                         AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
                    THEN json_array_length(CASE WHEN json_valid(body) THEN body END) END AS records
        FROM plm_page)""",
    # Records of the newest good fetch of every position, with ordinal = skip + position.
    "api_record": """(
        SELECT f.entity, f.skip, f.fetch_id, f.skip + u.pos - 1 AS ordinal, u.rec
        FROM (SELECT p.* FROM plm_page p JOIN (
                SELECT entity, skip, max(fetch_id) AS fetch_id
                FROM {page_fetch} g WHERE records IS NOT NULL GROUP BY entity, skip) c
              ON p.fetch_id = c.fetch_id) f,
             LATERAL (SELECT unnest(from_json(f.body, '["JSON"]')) AS rec,
                             generate_subscripts(from_json(f.body, '["JSON"]'), 1) AS pos) u)""",
    # Rows of the newest committed run.
    # Material left rows, one per key: the largest read_seq.
    "mat_left": """(
        SELECT * FROM (
            SELECT i.*, {key(item_no)} AS key,
                   row_number() OVER (PARTITION BY {key(item_no)} ORDER BY read_seq DESC) AS rn
            FROM erp_item i WHERE item_category IN %s) WHERE rn = 1)""" % _MATERIAL,
    "material_categories": _MATERIAL,
    # An API material's values in the order and form of the ERP item table: description to brand_code.
    "material_values": """[coalesce(rec->>'description', ''), {fold(rec->>'description2')}, {fold(rec->>'code2')},
        {fold(left(rec->>'uom', 2))}, {fold(left(rec->>'purchaseuom', 2))}, {fold(left(rec->>'category', 2))},
        {fold(left(rec->>'brand', 2))}]""",
    "prev_state": """(
        SELECT s.* FROM sync_state s
        WHERE s.run_id = (SELECT max(run_id) FROM sync_run WHERE status = 'committed'))""",
}

PARAM_BLOCKS = {
    # One ERP code-list row per key: latest modified_at, then largest code.
    "lookup_left": """(
        SELECT * FROM (
            SELECT l.*, {key(code)} AS key,
                   row_number() OVER (PARTITION BY {key(code)}
                                      ORDER BY modified_at DESC NULLS LAST, code DESC) AS rn
            FROM erp_lookup l WHERE table_name = '%s') WHERE rn = 1)""",
    # One API record per key of a collection: the one read last.
    "api_last": """(
        SELECT * FROM (
            SELECT r.*, {key(rec->>'code')} AS key,
                   row_number() OVER (PARTITION BY {key(rec->>'code')} ORDER BY ordinal DESC) AS rn
            FROM {api_record} r WHERE entity = '%s') WHERE rn = 1)""",
    # History of one entity: the newest committed run's rows, one per key.
    "prev": """(
        SELECT * FROM (
            SELECT s.*, row_number() OVER (PARTITION BY key ORDER BY compared_at DESC, state_id DESC) AS rn
            FROM {prev_state} s WHERE entity = '%s') WHERE rn = 1)""",
}

_PARAM = re.compile(r"\{(lookup_left|api_last|prev)\(([A-Za-z_ ]+)\)\}")
_CALL = re.compile(r"\{(key|fold)\(([^{}]*)\)\}")
_BLOCK = re.compile(r"\{([a-z_]+)\}")


def _call(m: re.Match) -> str:
    fn, arg = m.group(1), m.group(2)
    trimmed = f"trim(coalesce({arg}, ''), {_WS})"
    if fn == "key":
        return f"translate({trimmed}, {_UPPER}, {_LOWER})"
    return f"translate({trimmed}, {_LOWER}, {_UPPER})"


def expand(text: str) -> str:
    """Expand placeholders until none is left."""
    for _ in range(10):
        new = _PARAM.sub(lambda m: PARAM_BLOCKS[m.group(1)] % m.group(2), text)
        new = _CALL.sub(_call, new)
        new = _BLOCK.sub(lambda m: BLOCKS[m.group(1)] if m.group(1) in BLOCKS else m.group(0), new)
        if new == text:
            break
        text = new
    return text


def reference_sql() -> dict[str, str]:
    """Expanded SQL of every `<job>.sql` file, keyed by job name."""
    return {p.stem: expand(p.read_text()) for p in sorted(HERE.glob("*.sql"))}
