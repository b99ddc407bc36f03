"""Mine templates from free-text log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.messages import message_action
from vigilake.functions.sqltext import literal, literals
from vigilake.logs.activity import ACTIONS
from vigilake.operators.documents import compute_once
from vigilake.operators.joins import skew_safe_join

PLACEHOLDER = "<*>"

# A token is a word or the whitespace between words.
_TOKEN_PATTERN = r"[ \t\r]++|[^ \t\r]++"
_VARIABLE_TOKEN_PATTERN = r"\d|<\*>"


def mine_templates(logs: DataFrame, max_variants: int = 4) -> DataFrame:
    """Explode each free-text ``syslogmessage`` into lines and assign each line a template.

    Replaces ``syslogmessage`` with a 1-based ``line_no``, the trimmed ``line``, ``template_id``,
    ``template`` and ``variables``; blank lines are dropped. Lines with the same first token and
    token count are compared by position. A token is variable if it contains a digit, or if its
    position has more than ``max_variants`` distinct values. Substituting the variables for the
    ``<*>`` placeholders reconstructs the line.
    """
    free_text = (
        logs.where(
            f"{message_action('syslogmessage')} NOT IN ('', {literals(ACTIONS)})"
        )
        .selectExpr(
            "* EXCEPT (syslogmessage)", r"posexplode(split(syslogmessage, '\n'))"
        )
        .selectExpr(
            "* EXCEPT (pos, col)", "pos + 1 AS line_no", r"btrim(col, ' \t\r') AS line"
        )
        .where("line != ''")
    )
    tokens = f"regexp_extract_all(line, {literal(_TOKEN_PATTERN)}, 0)"
    lines = compute_once(free_text, "pieces", tokens).selectExpr(
        "*", f"xxhash64(size(pieces), {_mask_token('pieces[0]')}) AS shape"
    )

    variable_positions = (
        lines.selectExpr("shape", "posexplode(pieces) AS (place, piece)")
        .groupBy("shape", "place")
        .agg(F.expr(f"count(DISTINCT {_mask_token('piece')}) AS variants"))
        .groupBy("shape")
        .agg(
            F.expr(
                f"collect_set(if(variants > {max_variants}, place, NULL)) AS open_places"
            )
        )
    )
    is_variable = f"array_contains(open_places, place) OR piece RLIKE {literal(_VARIABLE_TOKEN_PATTERN)}"
    masked = f"transform(pieces, (piece, place) -> if({is_variable}, '{PLACEHOLDER}', piece))"
    return (
        skew_safe_join(lines, variable_positions, ["shape"])
        .selectExpr("*", f"array_join({masked}, '') AS template")
        .selectExpr(
            *free_text.columns,
            "xxhash64(template) AS template_id",
            "template",
            f"filter(pieces, (piece, place) -> {is_variable}) AS variables",
        )
    )


def _mask_token(token: str) -> str:
    return f"if({token} RLIKE {literal(_VARIABLE_TOKEN_PATTERN)}, '{PLACEHOLDER}', {token})"
