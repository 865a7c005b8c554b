"""Deduplicate chat logs and render them as training text.

A service that logs the full history with every request stores a new snapshot of the conversation after each
turn. Snapshots are detected with rolling hashes over their turns, and only the longest one is rendered.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import literal
from stayline.llm.tables import broadcast_if_small, join_lookup_table, save
from stayline.operators.frames import aggregate
from stayline.operators.ordering import with_position

# Sort and deduplication key for turns within a conversation: the turn number plus a hash of the role and text.
_TURN_SORT_KEY = """struct(
    said.turn IS NULL AS unnumbered, said.turn AS number,
    xxhash64(0, said.role, said.text) AS high, xxhash64(1, said.role, said.text) AS low)"""
_HASH_HALVES = ("high", "low")
_TURN_STRUCT = "struct(conversation, place) AS turn"
_PART_KEYS = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role whose turns contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations (conv_id, turn, role, text) that are not a prefix of a longer one.

    Conversations are compared by their roles and texts in turn order, regardless of the actual turn numbers.
    Among duplicates, the lowest ``conv_id`` is kept and ``n_copies`` holds their count. The other columns are
    ``part``, ``n_turns``, ``text`` and ``loss_spans``. Each span covers the text and closing delimiter of a
    ``learned_role`` turn, as zero-based code point offsets with an exclusive ``stop``. Spans are computed from
    lengths, so a delimiter inside a text cannot shift them.

    Each conversation produces one row with ``part`` 0. One with more than ``turns_per_part`` turns is split
    across additional rows so that no task has to hold all of it. Texts are never truncated.

    Duplicate rows count once. Distinct rows that share a turn number are all kept, ordered by hash, and null
    turn numbers sort last. A null role becomes ``unknown``, a null text becomes empty, and all rows with a
    null ``conv_id`` are treated as one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs room for at least one turn")
    turns = conversations.selectExpr(
        "named_struct('conv_id', conv_id) AS conversation",
        "struct(turn, nvl(role, 'unknown') AS role, nvl(text, '') AS text) AS said",
    ).selectExpr("*", f"{_TURN_SORT_KEY} AS place")
    turn_hashes = save(turns.drop("said").distinct(), "turn-hashes")
    with_part = _make_turn_partitioner(turn_hashes, turns_per_part)
    maximal = save(
        _find_maximal_conversations(
            _hash_prefixes(with_part(turn_hashes), turns_per_part)
        ),
        "maximal-conversations",
    )
    return _render_turns(
        join_lookup_table(with_part(turns), maximal, "conversation"), template
    )


def _make_turn_partitioner(
    turn_hashes: DataFrame, turns_per_part: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the ``part`` column to a DataFrame of turns.

    Long conversations are split by sorted position, so part size is bounded regardless of the turn numbers.
    """
    turn_counts = turn_hashes.groupBy("conversation").count()
    long_conversations = save(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count"),
        "long-conversations",
    )
    if long_conversations.isEmpty():
        return lambda turns: turns.selectExpr("*", "0L AS part")
    numbered = with_position(
        join_lookup_table(turn_hashes, long_conversations, "conversation"),
        "position",
        ["place"],
        by=["conversation"],
    )
    parts = numbered.selectExpr(
        _TURN_STRUCT, f"position DIV {int(turns_per_part)} AS part"
    )
    overflow_turns = save(parts.filter("part > 0"), "later-turns")
    return lambda turns: join_lookup_table(
        turns.selectExpr("*", _TURN_STRUCT), overflow_turns, "turn", "left"
    ).fillna({"part": 0})


def _hash_prefixes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute the ``prefix`` ending at each turn, as an array of its length and the two halves of its hash.

    The prefix hash is the XOR of its turns, each hashed with its position. It is computed cumulatively within
    each part, so only a conversation's per-part totals have to be combined in a single task.
    """
    running_window = (
        "PARTITION BY conversation, part ORDER BY place ROWS UNBOUNDED PRECEDING"
    )
    numbered = turns.selectExpr(
        "*",
        f"part * {int(turns_per_part)} + row_number() OVER ({running_window}) AS position",
    )
    rolling_hash_exprs = (
        f"bit_xor(xxhash64(position, place.{half})) OVER ({running_window}) AS {half}"
        for half in _HASH_HALVES
    )
    rolling_hashes = save(
        numbered.selectExpr(*_PART_KEYS, "position", *rolling_hash_exprs),
        "turn-prefixes",
    )
    carry_hashes = rolling_hashes.filter(
        F.col("position") % turns_per_part == 0
    ).selectExpr(
        "conversation",
        "part + 1 AS part",
        *(
            f"bit_xor({half}) OVER (PARTITION BY conversation ORDER BY position) AS carried_{half}"
            for half in _HASH_HALVES
        ),
    )
    prefix_hash_sql = ", ".join(
        f"{half} ^ nvl(carried_{half}, 0)" for half in _HASH_HALVES
    )
    joined = rolling_hashes.join(
        broadcast_if_small(save(carry_hashes, "carried-hashes")), _PART_KEYS, "left"
    )
    return joined.selectExpr(
        "conversation", f"array(position, {prefix_hash_sql}) AS prefix"
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another conversation.

    A prefix is proper if more conversations contain it than end at it. Both sides of the anti-join have one
    row per prefix, so a prefix shared by most conversations does not skew the join.
    """
    conversation_hashes = aggregate(
        prefixes, ["conversation"], {"whole": "max(prefix)"}
    )
    deduplicated = aggregate(
        conversation_hashes,
        ["whole"],
        {"conversation": "min(conversation)", "n_copies": "count(*)"},
    )
    prefix_counts = aggregate(prefixes, ["prefix"], {"n_reaching": "count(*)"})
    return deduplicated.join(
        prefix_counts, F.expr("whole = prefix AND n_reaching > n_copies"), "left_anti"
    ).drop("whole")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each part's turns, adding delimiters and hashes after the aggregation to keep the shuffle small."""
    header_expr = f"concat({literal(template.before_role)}, said.role, {literal(template.after_role)}) AS head"
    body_expr = f"concat(said.text, {literal(template.after_text)}) AS body"
    turn_expr = f"struct({_TURN_SORT_KEY} AS place, {header_expr}, {body_expr}, said.role = {literal(template.learned_role)} AS learned)"
    span_expr = "named_struct('start', seen.chars + length(t.head), 'stop', seen.chars + length(t.head) + length(t.body))"
    loss_spans_expr = f"""aggregate(
        turns,
        named_struct('chars', 0, 'spans', cast(array() AS array<struct<start: int, stop: int>>)),
        (seen, t) -> named_struct(
            'chars', seen.chars + length(t.head) + length(t.body) + {len(template.after_turn)},
            'spans', if(t.learned, array_append(seen.spans, {span_expr}), seen.spans)),
        seen -> seen.spans)"""
    sorted_turns_agg = {
        "turns": f"sort_array(transform(collect_set(said), said -> {turn_expr}))"
    }
    return aggregate(turns, [*_PART_KEYS, "n_copies"], sorted_turns_agg).selectExpr(
        "conversation.conv_id AS conv_id",
        "part",
        "n_copies",
        "size(turns) AS n_turns",
        f"array_join(transform(turns, t -> concat(t.head, t.body, {literal(template.after_turn)})), '') AS text",
        f"{loss_spans_expr} AS loss_spans",
    )
