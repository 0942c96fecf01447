"""Reconstruct conversations in reply order from the quotes in message threads, and strip the quoted text.

Each message has a thread id ``conv_id``, a chronologically increasing integer ``turn``, a ``role`` and a ``text``.
No step collects an entire thread, so threads can be arbitrarily large. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql, columns, literal, alias_exprs
from daybook.llm.corpus import deduplicate_by_id, stored
from daybook.operators.layout import join_skewed

_MESSAGE_KEY = ["conv_id", "turn"]
_TURNS_PER_BLOCK = 4096

# These patterns expect a newline prepended to the text, so that every line starts with one.
_ATTRIBUTION = (
    r"\n[^\n]*+(?<=(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]?\r?)(?=\s++>)"
)
_SPACE_BEFORE_MARKER = r"([\n>])[ \t]++(?=>)"
_BLOCK_OF_ONE_LEVEL = r"\n(>*+)[^\n]*+(?:\n\1(?!>)[^\n]*+)*+"
_QUOTED_LINE = r"\n[ \t]*+>[^\n]*+(?:\n[ \t\r]*+(?=\n))*+"

_SENTENCE_OR_PARAGRAPH_END = r"[.!?。！？…\n](?:(?<!\n)(?![a-z0-9])|(?=[> \t\r]*+\n))"
_PUNCTUATION = r"[^a-z \p{L}\p{N}]+"


def _regexp_replace(text: Sql, pattern: str, replacement: str = "") -> Sql:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


_TEXT_WITHOUT_ATTRIBUTION = _regexp_replace(r"concat('\n', text)", _ATTRIBUTION)
_NORMALIZED_TEXT = _regexp_replace(
    _TEXT_WITHOUT_ATTRIBUTION, _SPACE_BEFORE_MARKER, "$1"
)
_UNQUOTED_TEXT = (
    rf"btrim({_regexp_replace(_TEXT_WITHOUT_ATTRIBUTION, _QUOTED_LINE)}, ' \t\r\n')"
)


def _prepare_messages(messages: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        messages.selectExpr(
            "conv_id", "bigint(turn) AS turn", "role", "nvl(text, '') AS text"
        ),
        _MESSAGE_KEY,
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return each sentence's quote ``level`` and a hash that is insensitive to line wrapping and case."""
    blocks_expr = (
        f"regexp_extract_all({_NORMALIZED_TEXT}, {literal(_BLOCK_OF_ONE_LEVEL)}, 0)"
    )
    alphanumeric_expr = f"replace({_regexp_replace('sentence', _PUNCTUATION)}, ' ')"
    return (
        messages.selectExpr(*_MESSAGE_KEY, f"explode({blocks_expr}) AS block")
        .selectExpr("*", r"length(regexp_extract(block, '^\n(>*)', 1)) AS level")
        .selectExpr(
            *_MESSAGE_KEY,
            "level",
            f"explode(split(lower(block), {literal(_SENTENCE_OR_PARAGRAPH_END)})) AS sentence",
        )
        .selectExpr(
            *_MESSAGE_KEY, "level", f"explode(array({alphanumeric_expr})) AS words"
        )
        .filter("words != ''")
        .selectExpr(
            *_MESSAGE_KEY,
            "level",
            "xxhash64(words) AS passage",
            "length(words) AS size",
        )
    )


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """For each message and quote level, find the earlier message where most of the quoted text first appeared.

    Passages are weighted by length divided by frequency in the thread, which down-weights greetings and signatures.
    """
    source_aggs = columns(source="min(turn)", uses="count(*)")
    originals = (
        passages.filter("level = 0").groupBy("conv_id", "passage").agg(*source_aggs)
    )
    return (
        join_skewed(passages.filter("level > 0"), originals, ["conv_id", "passage"])
        .filter("source < turn")
        .groupBy(*_MESSAGE_KEY, "level", "source")
        .agg(*columns(weight="sum(size * 1000L DIV uses)"))
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(*columns(source="max(struct(weight, source)).source"))
    )


def _with_previous_turn(messages: DataFrame) -> DataFrame:
    """Find each message's previous turn in its thread, first within blocks of turns and then across blocks."""
    turns = messages.selectExpr(*_MESSAGE_KEY, f"turn DIV {_TURNS_PER_BLOCK} AS block")
    blocks = (
        turns.groupBy("conv_id", "block")
        .agg(*columns(last="max(turn)"))
        .selectExpr(
            "conv_id",
            "block",
            "lag(last) OVER (PARTITION BY conv_id ORDER BY block) AS before_block",
        )
    )
    previous_expr = "coalesce(lag(turn) OVER (PARTITION BY conv_id, block ORDER BY turn), before_block)"
    return turns.join(blocks, ["conv_id", "block"]).selectExpr(
        *_MESSAGE_KEY, f"{previous_expr} AS previous"
    )


def _resolve_parents(messages: DataFrame) -> DataFrame:
    """Select each message's ``parent`` using the highest-ranked ``evidence`` available."""
    level_window = "OVER (PARTITION BY conv_id, turn ORDER BY level)"
    sources = _find_quote_sources(
        stored(_extract_passages(messages), "quoted-passages")
    ).selectExpr(
        "*",
        *alias_exprs(
            outer_source=f"lag(source) {level_window}",
            outer_level=f"lag(level) {level_window}",
        ),
    )
    # A nested quote identifies the quoted message's parent, even if that message's stored copy lacks the quote.
    quote_links = sources.filter(
        "outer_source IS NULL OR (level = outer_level + 1 AND source < outer_source)"
    ).selectExpr(
        *alias_exprs(
            conv_id="conv_id", turn="nvl(outer_source, turn)", parent="source"
        ),
        *alias_exprs(
            rank="if(outer_source IS NULL, 2, 1)",
            evidence="if(outer_source IS NULL, 'quote', 'nested_quote')",
        ),
    )
    order_links = _with_previous_turn(messages).selectExpr(
        *_MESSAGE_KEY,
        *alias_exprs(
            parent="previous", rank="0", evidence="nvl2(previous, 'order', NULL)"
        ),
    )
    best_link_expr = "max(struct(rank, parent, evidence))"
    return (
        quote_links.union(order_links)
        .groupBy(*_MESSAGE_KEY)
        .agg(*columns(best=best_link_expr))
        .select(*_MESSAGE_KEY, "best.parent", "best.evidence")
    )


def _with_ancestry(links: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``branch`` by pointer doubling, in O(log depth) joins.

    Each iteration writes only the messages whose root was still unresolved, so one deep thread does not cause
    the others to be rewritten.
    """
    parent_key = ["conv_id", "parent"]
    first_replies = links.groupBy(*parent_key).agg(*columns(first_reply="min(turn)"))
    initial_paths = join_skewed(links, first_replies, parent_key, "left").selectExpr(
        *links.columns,
        *alias_exprs(
            above="parent",
            root="turn",
            depth="0L",
            branch="if(turn = first_reply, NULL, turn)",
        ),
    )
    paths = latest_paths = stored(initial_paths, "reply-paths")
    while not (unresolved := latest_paths.filter("above IS NOT NULL")).isEmpty():
        ancestors = paths.selectExpr(
            "conv_id", "turn AS above", "struct(above, root, depth, branch) AS upper"
        )
        extended_paths = join_skewed(
            unresolved, ancestors, ["conv_id", "above"]
        ).selectExpr(
            *links.columns,
            *alias_exprs(
                above="upper.above", root="upper.root", depth="depth + upper.depth + 1"
            ),
            "coalesce(branch, upper.branch) AS branch",
        )
        latest_paths = stored(extended_paths, "reply-paths")
        paths = paths.filter("above IS NULL").union(latest_paths)
    return paths.drop("above")


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message with quotes stripped from ``text`` and its position in the thread's reply tree.

    Lines starting with ``>`` are quotes, one level per marker. ``parent`` is the source turn of the outermost
    traceable quote (``evidence`` 'quote'). It falls back to the turn inferred from nested quotes in other
    messages ('nested_quote'), then to the previous turn ('order'). Ties go to the later turn.
    ``depth`` is the number of ancestors up to ``root``. The first reply to a message inherits its ``branch``;
    any other message starts a new branch, identified by its own turn.

    Null and quote-only texts become empty strings, and their messages stay in the tree. Long texts are not
    truncated, and null roles are preserved. Rows missing ``conv_id`` or ``turn`` are dropped, and the rest are
    deduplicated on that key, keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    messages = _prepare_messages(messages)
    unquoted = messages.selectExpr(*_MESSAGE_KEY, "role", f"{_UNQUOTED_TEXT} AS text")
    return unquoted.join(
        _with_ancestry(stored(_resolve_parents(messages), "reply-links")), _MESSAGE_KEY
    )


def format_conversations(
    linked_messages: DataFrame, turn_format: str = "<|%s|>\n%s\n", most_turns: int = 256
) -> DataFrame:
    """Return one row per branch from ``link_replies``, with its ``turns`` in reply order and their ``transcript``.

    ``turn_format`` takes the role ('unknown' if null) and the text. ``reply_to`` is the parent turn of the first
    message. Branches are split into a new row whenever the depth reaches a multiple of ``most_turns``, so row
    size is bounded and every message appears in exactly one row.
    """
    formatted_expr = (
        f"format_string({literal(turn_format)}, nvl(role, 'unknown'), text) AS written"
    )
    return (
        linked_messages.selectExpr(
            "*", formatted_expr, f"depth DIV {most_turns} AS part"
        )
        .groupBy("conv_id", "branch", "part")
        .agg(
            *columns(
                said="array_sort(collect_list(struct(depth, turn, parent, evidence, written)))"
            )
        )
        .selectExpr(
            *alias_exprs(
                conv_id="conv_id",
                branch="branch",
                part="part",
                reply_to="said[0].parent",
                turns="said.turn",
            ),
            *alias_exprs(
                n_quoting="size(filter(said, one -> one.evidence != 'order'))"
            ),
            "array_join(said.written, '') AS transcript",
        )
    )
