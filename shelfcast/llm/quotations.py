"""Chat transcripts from messages that quote each other, with built-in expressions only.

Mail and forum dumps often lack reply headers, but a reply quotes what it answers behind ``>``, and
what that had quoted behind ``> >``.

1. Each message is split into its quote levels, and their normalised passages are hashed.
2. Every quoted passage is matched with the latest earlier message that wrote it. This is an as-of
   join, so a passage that thousands wrote and thousands quote still gives one match per quote.
3. The message with most matched text on the shallowest matched level is the parent.
4. Reply chains are numbered by pointer jumping, and rendered without the quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import WHITE_SPACE, column, deduplicate_by_id, materialise
from shelfcast.llm.skew import (
    num_salt_buckets,
    lookup_join,
    with_group_aggregates,
    with_preceding_aggregate,
)

# One turn in the ChatML layout, from its role and its text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MAX_TURNS = 64

# A single line of a longer passage is evidence only if it has this many characters.
MIN_LINE_CHARS = 20

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
# The endings of "On Monday, Kim wrote:" in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(wrote|writes|schrieb.{0,100}|a écrit|escribió)\s*:\s*$"
_MAX_RANGE_BUCKETS = 1024


def _parse_line(line: Column) -> Column:
    marks = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
    depth = F.length(marks) - F.length(F.replace(marks, F.lit(">")))
    return F.struct(
        depth.alias("depth"), F.substr(line, F.length(marks) + 1).alias("body")
    )


def _drop_attributions(lines: Column) -> Column:
    """Drop the lines that only introduce the quote below them."""

    def is_content(line: Column, index: Column) -> Column:
        below = F.get(lines, index + 1)
        below = F.when(F.trim(below["body"]) == "", F.get(lines, index + 2)).otherwise(
            below
        )
        opens_quote = F.coalesce(below["depth"] > line["depth"], F.lit(False))
        return ~(opens_quote & line["body"].rlike(_ATTRIBUTION_PATTERN))

    return F.filter(lines, is_content)


def _text_by_quote_depth(lines: Column) -> Column:
    """Per quote depth, its lower-cased text without spaces. Other depths leave blank lines."""

    def level(depth: Column) -> Column:
        own = F.transform(
            lines, lambda line: F.when(line["depth"] == depth, line["body"])
        )
        text = F.regexp_replace(
            F.lower(F.array_join(own, "\n", "")), r"[\h\x0B\f\r]+", ""
        )
        return F.struct(depth.alias("depth"), text.alias("text"))

    return F.map_from_entries(F.transform(F.array_distinct(lines["depth"]), level))


def _fingerprint_struct(depth: Column, *texts: Column) -> Column:
    weight = F.length(F.concat(*texts))
    return F.struct(
        depth.alias("depth"), F.xxhash64(*texts).alias("hash"), weight.alias("weight")
    )


def _extract_fingerprints(levels: Column, min_line_chars: int) -> Column:
    """The hashes that a message offers, at depth 0, and those that it seeks, at greater depths.

    Paragraphs are hashed without their line breaks, so a quote may be wrapped anew, and line by
    line, so it may be trimmed. One more hash covers a level together with the one below it, which
    tells apart equal answers to different questions.
    """

    def unwrapped(text: Column) -> Column:
        return F.replace(text, F.lit("\n"))

    def of_level(level: Column) -> Column:
        paragraphs = F.transform(F.split(level["value"], "\n\n+"), unwrapped)
        lines = F.filter(
            F.split(level["value"], "\n"), lambda x: F.length(x) >= min_line_chars
        )
        return F.transform(
            F.array_union(paragraphs, lines),
            lambda x: _fingerprint_struct(level["key"], x),
        )

    whole = [unwrapped(F.try_element_at(levels, F.lit(depth))) for depth in range(3)]
    nested = F.array(
        *(
            _fingerprint_struct(F.lit(depth), whole[depth], whole[depth + 1])
            for depth in range(2)
        )
    )
    clues = F.concat(F.flatten(F.transform(F.map_entries(levels), of_level)), nested)
    return F.filter(clues, lambda clue: clue["weight"] > 0)


def _parse_messages(messages: DataFrame, min_line_chars: int) -> DataFrame:
    lines = F.col("lines")
    own = F.array_join(F.filter(lines, lambda line: line["depth"] == 0)["body"], "\n")
    raw_lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    return (
        messages.withColumn("lines", F.transform(raw_lines, _parse_line))
        .withColumn("lines", _drop_attributions(lines))
        .withColumn("levels", _text_by_quote_depth(lines))
        .withColumn("text", F.btrim(own, F.lit(WHITE_SPACE)))
        .withColumn("clues", _extract_fingerprints(F.col("levels"), min_line_chars))
        .drop("lines", "levels")
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """``id``, ``sent`` and ``parent`` of each message whose quotes match an earlier one."""
    time = F.col("sent").cast("double")
    stretches = min(num_salt_buckets(parsed), _MAX_RANGE_BUCKETS)
    shares = [step / stretches for step in range(1, stretches)]
    bounds = parsed.agg(F.percentile_approx(time, shares)).first()[0] or [0.0]
    stretch = F.size(F.filter(F.lit(bounds), lambda bound: bound < time))

    clues = parsed.withColumn("stretch", stretch).select(
        "id", "sent", "stretch", F.inline("clues")
    )
    matches = with_preceding_aggregate(
        clues.withColumn("offered", F.col("depth") == 0),
        keys=["hash"],
        stretch="stretch",
        order=["sent", "id", "offered"],
        value=F.when(F.col("offered"), F.struct("sent", "id")),
        aggregate=F.max,
        combine=F.greatest,
    )
    best = F.max(F.struct(-F.col("depth"), "weight", "preceding"))
    return (
        matches.filter(~F.col("offered") & F.isnotnull("preceding"))
        .groupBy("id", "sent", "depth", "preceding")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id", "sent")
        .agg(best["preceding"]["id"].alias("parent"))
    )


def _resolve_reply_chains(parents: DataFrame) -> DataFrame:
    """For each reply, its ``parent``, the id at the ``head`` of its chain, and its ``turn``.

    Each step doubles the distance that an unfinished reply has looked back. Chains don't branch,
    so no two replies ever look at the same message.
    """
    first = F.min_by("id", F.struct("sent", "id"))
    continues = F.col("id") == F.col("first_reply")
    chains = with_group_aggregates(parents, ["parent"], "id", first_reply=first).select(
        "id",
        "parent",
        F.when(continues, F.col("parent")).otherwise(F.col("id")).alias("head"),
        F.lit(1).cast("long").alias("turn"),
        continues.alias("open"),
    )
    chains = materialise(chains, "reply-chains")
    while not chains.filter("open").isEmpty():
        ahead = chains.select("id", F.struct("head", "turn", "open")).toDF("head", "up")
        advanced = (
            chains.filter("open")
            .join(ahead, "head", "left")
            .select(
                "id",
                "parent",
                F.coalesce("up.head", "head"),
                F.col("turn") + F.zeroifnull("up.turn"),
                F.coalesce("up.open", F.lit(False)),
            )
        )
        chains = materialise(chains.filter("NOT open").union(advanced), "reply-chains")
    return chains.drop("open")


def link_replies(
    messages: DataFrame,
    id_column: str = "message_id",
    sent_column: str = "sent_at",
    role_column: str = "role",
    text_column: str = "text",
    min_line_chars: int = MIN_LINE_CHARS,
) -> DataFrame:
    """The turns: ``conversation_id``, ``turn``, ``message_id``, ``parent_id``, ``role``, ``text``.

    ``sent_column`` is a timestamp or a number. Ties go by id, and a null time is the earliest. A
    message's first reply continues its conversation. Each later reply opens one under its own id,
    with a copy of the answered message as turn 0. A message whose quotes match nothing opens one
    too; if only its deeper quotes match, it is linked to that ancestor.

    ``text`` is the whole message without quotes and their attribution lines, and empty for a null
    text. A null role stays null. Rows that share an id are one message, and rows without an id take
    no part. No other column is read, and an empty table gives an empty result.
    """
    wanted = map(column, (id_column, sent_column, role_column, text_column))
    messages = (
        messages.select(*wanted)
        .toDF("id", "sent", "role", "text")
        .filter(F.isnotnull("id"))
    )
    parsed = deduplicate_by_id(
        materialise(_parse_messages(messages, min_line_chars), "messages"), "id"
    )
    chains = _resolve_reply_chains(materialise(_find_parents(parsed), "reply-parents"))

    texts = parsed.select("id", "role", "text").join(chains, "id", "left")
    content = ["id", "parent", "role", "text"]
    turns = texts.select(F.coalesce("head", "id"), F.zeroifnull("turn"), *content)
    branches = chains.filter("head = id").select("id", "parent").toDF("branch", "id")
    openings = lookup_join(branches, texts, "id", "branch").select(
        "branch", F.lit(0), *content
    )
    names = ("conversation_id", "turn", "message_id", "parent_id", "role", "text")
    return turns.union(openings).toDF(*names)


def build_chat_transcripts(
    turns: DataFrame, template: str = CHAT_TEMPLATE, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Gather linked turns as ``conversation_id``, ``part``, ``messages`` and ``text``.

    A long conversation goes on in further parts of ``max_turns`` turns, so no row grows without
    bound. ``messages`` lists the turns in reply order. ``text`` renders them by ``template``, with
    'unknown' for a null role.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive.")

    def rendered(turn: Column) -> Column:
        return F.format_string(
            template, F.coalesce(turn["role"], F.lit("unknown")), turn["text"]
        )

    in_order = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "role", "text"))
    )
    return (
        turns.groupBy(
            "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
        )
        .agg(in_order.alias("messages"))
        .withColumn("text", F.array_join(F.transform("messages", rendered), ""))
    )
