"""Reconstruct conversation threads from quoted text, using only built-in expressions.

Email and forum dumps often lack reply headers, but a reply quotes its parent with ``>`` and
its grandparent with ``>>``. Each quoted passage is hashed and joined to its sources, the messages
that contain it as unquoted text. Nested quotes disambiguate between multiple sources. The best
match becomes the parent, and the quotes are stripped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    bit_xor,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wattbook.llm.expressions import indices, let, unique_column_name, sanitized_text
from wattbook.llm.tables import with_offset
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import prepare_skewed_join
from wattbook.scratch import materialize, materialize_with_metrics

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the attribution line ("... wrote:") that email clients add, in four languages.
_ATTRIBUTION_PATTERN = (
    r"(?iU)\b(wrote|writes|a écrit|escribió|schrieb\b[^:]{0,200})\s?:\s*$"
)


def _parse_lines(text: Column) -> Column:
    """Parse non-attribution lines into quote ``level``, ``raw`` text and normalised ``words``."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        words = regexp_replace(
            lower(regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")), r"(?U)\s+", " "
        )
        return struct(
            level.alias("level"), line.alias("raw"), trim(words).alias("words")
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = get(lines, i + 1)
            next_line = when(next_line["words"] == "", get(lines, i + 2)).otherwise(
                next_line
            )
            is_deeper = (next_line["level"] > line["level"]).eqNullSafe(True)
            return is_deeper & line["words"].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return let(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def _extract_passages(lines: Column) -> Column:
    """Return ``level``, ``hash`` and ``chars`` for each distinct line, paragraph and quote level.

    Paragraphs match re-wrapped quotes, and lines match trimmed quotes. The full text of a level
    identifies a message whose individual paragraphs all appear in other messages too.
    """

    def find_paragraph_boundaries(step: int) -> Column:
        def is_boundary(i: Column) -> Column:
            line, neighbour = lines[i], get(lines, i + step)
            same_paragraph = (neighbour["words"] != "") & (
                neighbour["level"] == line["level"]
            )
            return (line["words"] != "") & ~same_paragraph.eqNullSafe(True)

        return F.filter(indices(size(lines)), is_boundary)

    def build_passage(level: Column, words: Column) -> Column:
        digest = unhex(md5(words))
        return struct(
            level.alias("level"), digest.alias("hash"), length(words).alias("chars")
        )

    def build_paragraph(first: Column, last: Column) -> Column:
        words = array_join(F.slice(lines, first + 1, last - first + 1)["words"], " ")
        return when(last > first, build_passage(lines[first]["level"], words))

    def build_level_passages(non_empty_lines: Column) -> Column:
        def build_level_passage(level: Column) -> Column:
            words = F.filter(non_empty_lines, lambda line: line["level"] == level)[
                "words"
            ]
            return build_passage(level, array_join(words, " "))

        return transform(array_distinct(non_empty_lines["level"]), build_level_passage)

    def deduplicate_sorted(sorted_passages: Column) -> Column:
        return F.filter(
            sorted_passages, lambda x, i: ~x.eqNullSafe(get(sorted_passages, i - 1))
        )

    line_passages = transform(
        lines,
        lambda line: when(
            line["words"] != "", build_passage(line["level"], line["words"])
        ),
    )
    level_passages = let(
        F.filter(lines, lambda line: line["words"] != ""), build_level_passages
    )
    passages = concat(
        line_passages,
        zip_with(
            find_paragraph_boundaries(-1), find_paragraph_boundaries(1), build_paragraph
        ),
        level_passages,
    )
    return let(sort_array(array_compact(passages)), deduplicate_sorted)


def _parse_message(text: Column) -> Column:
    def build_message(lines: Column) -> Column:
        unquoted = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["raw"], "\n"
        )
        return struct(
            btrim(unquoted, lit("\n")).alias("own"),
            _extract_passages(lines).alias("passages"),
        )

    return let(_parse_lines(text), build_message)


def _group_messages_by_passage(sources: DataFrame) -> DataFrame:
    """Aggregate source messages into one row per passage ``key``.

    ``original`` is the earliest source and ``second`` the next. Keys with the same set of sources
    share a ``group``, and ``differ`` is true if any two of those sources have different quotes.
    """
    message_id = col("message.message_id")
    group_hash = struct(
        *(bit_xor(xxhash64(lit(seed), message_id)).alias(seed) for seed in "ab")
    )
    groups = materialize(
        sources.groupBy("key").agg(
            F.min("message").alias("original"),
            count("*").alias("n_holders"),
            group_hash.alias("group"),
            (F.min("quoting") != F.max("quoting")).alias("differ"),
        )
    )
    second_sources = (
        sources.join(
            groups.filter(col("n_holders") > 1).select("key", "original"), "key"
        )
        .filter(col("message") > col("original"))
        .select("key", "message")
    )
    second_sources = (
        prepare_skewed_join(second_sources)
        .groupBy("key")
        .agg(F.min("message").alias("second"))
    )
    return prepare_skewed_join(groups.join(second_sources, "key", "left"))


def _find_common_sources(matches: DataFrame, sources: DataFrame) -> DataFrame:
    """For quotes with only ambiguous passages, find the earliest message containing all of them.

    Each distinct passage set is looked up once, among the sources of its rarest passage.
    """
    sources = sources.select(
        "key", "message", col("message.message_id").alias("holder")
    )
    rarest_first = sort_array(
        collect_list(when(col("tied"), struct("n_holders", "key")))
    )
    has_conflicting_sources = (
        bool_and("tied") & bool_or("counts") & (F.min("original") != F.max("original"))
    )
    quotes = materialize(
        matches.groupBy("message", "level")
        .agg(rarest_first["key"].alias("keys"), has_conflicting_sources.alias("split"))
        .filter("split")
        .withColumn(
            "set", md5(array_join(transform("keys", lambda key: F.hex(key)), ""))
        )
    )
    passage_sets = quotes.select("set", "keys").distinct()
    earliest_sources = (
        passage_sets.select(
            "set", col("keys")[0].alias("key"), size("keys").alias("size")
        )
        .join(sources, "key")
        .drop("key")
        .join(passage_sets.select("set", explode("keys").alias("key")), "set")
        .join(sources.select("key", "holder"), ["key", "holder"], "semi")
        .groupBy("set", "size", "message")
        .count()
        .filter(col("count") == col("size"))
        .groupBy("set")
        .agg(F.min("message").alias("original"))
    )
    return (
        quotes.join(prepare_skewed_join(earliest_sources), "set")
        .filter(col("original") < col("message"))
        .select(col("message.message_id").alias("id"), "level", "original")
    )


def _find_candidate_sources(messages: DataFrame, min_chars: int) -> DataFrame:
    """Find each earlier ``original`` that a message ``id`` may be quoting at a given ``level``.

    A passage resolves to its earliest source. While it has multiple sources, each iteration adds
    the next nested quote to the join key, keeping only the sources with the same quote. Passages
    with the same sources are processed as one group, which avoids a cross product between the
    lines of a long duplicate and all the lines it quotes.
    """
    level = col("level")
    current_level = col("reached")
    message = col("message")
    id_col = message["message_id"].alias("id")
    quote = col("quote")
    quoted_passages = F.filter("passages", lambda passage: passage["level"] > 0)
    quotes = messages.select(id_col, quoted_passages.alias("quotes"))
    passages = (
        messages.withColumn("quoting", xxhash64(quoted_passages))
        .withColumn("deepest", array_max("passages.level"))
        .select("message", "quoting", "deepest", inline("passages"))
        .withColumns({"key": col("hash"), "reached": level})
    )
    sources = passages.filter(level == 0).select("key", "message", "quoting")
    pending_quotes = passages.filter(level > 0).drop("quoting")

    def build_join_key(relative_level: Column) -> Column:
        composite_key = concat_ws(
            " ", "group.a", "group.b", relative_level, F.hex(quote["hash"])
        )
        return unhex(md5(composite_key)).alias("key")

    is_ambiguous = (col("second") < message).eqNullSafe(True)
    needs_refinement = is_ambiguous & col("differ") & (current_level < col("deepest"))
    is_valid_match = (col("chars") >= min_chars) | ~is_ambiguous
    group_cols = ["message", "level", "reached", "deepest", "group"]
    candidate_dfs = []
    while True:
        groups = _group_messages_by_passage(sources)
        matches, metrics = materialize_with_metrics(
            pending_quotes.join(groups, "key")
            .filter(col("original") < message)
            .withColumns(
                {
                    "tied": is_ambiguous,
                    "open": needs_refinement,
                    "counts": is_valid_match,
                }
            )
            .withColumn("key", when(is_ambiguous, col("key")))
            .drop("hash", "second", "differ"),
            open=count_if("open"),
        )
        if not candidate_dfs:
            candidate_dfs.append(_find_common_sources(matches, sources))
        candidate_dfs.append(
            matches.filter("counts").select(id_col, "level", "original")
        )
        if not metrics["open"]:
            return stack(candidate_dfs)
        unresolved = matches.filter("open")
        next_level = array_min(
            F.filter("quotes.level", lambda quote_level: quote_level > current_level)
        )
        pending_quotes = (
            unresolved.groupBy(*group_cols)
            .agg(F.max("chars").alias("chars"))
            .select("*", id_col)
            .join(quotes, "id")
            .withColumn("reached", next_level)
            .select(*group_cols, "chars", explode("quotes").alias("quote"))
            .filter(quote["level"] == current_level)
            .select("*", build_join_key(current_level - level))
            .drop("group", "quote")
        )
        unresolved_groups = groups.join(
            unresolved.select("group").distinct(), "group", "semi"
        )
        sources = materialize(
            sources.join(unresolved_groups.select("key", "group"), "key")
            .select("group", "message", "quoting", id_col)
            .distinct()
            .join(quotes, "id")
            .select("group", "message", "quoting", explode("quotes").alias("quote"))
            .select(build_join_key(quote["level"]), "message", "quoting")
        )


def _find_parents(messages: DataFrame, min_chars: int) -> DataFrame:
    """Find the ``parent_id`` of each message ``id`` that quotes an earlier message."""
    level = col("level")
    chars = col("chars")
    reply_window = Window.partitionBy("id")
    candidates = materialize(
        _find_candidate_sources(messages, min_chars)
        .distinct()
        .withColumn("shallowest", F.min(level).over(reply_window))
        .filter(level == col("shallowest"))
        .select(
            "id",
            "shallowest",
            "original",
            col("original.message_id").alias("parent_id"),
        )
        .withColumn("contested", count("*").over(reply_window) > 1)
    )
    passages = messages.select(
        col("message.message_id").alias("id"), inline("passages")
    )
    parent_passages = passages.toDF("parent_id", "below", "hash", "chars")
    is_unquoted = col("below") == 0
    best_matches = (
        candidates.filter("contested")
        .join(parent_passages, "parent_id")
        .withColumn("level", col("shallowest") + col("below"))
        .join(passages, ["id", "level", "hash"], "semi")
        .groupBy("id", "original")
        .agg(
            F.sum(when(is_unquoted, chars)).alias("own"),
            F.sum(chars).alias("with_nested"),
        )
        .withColumn("confirmed", col("with_nested") > col("own"))
        .groupBy("id")
        .agg(F.max(struct("confirmed", "own", "with_nested", "original")).alias("best"))
        .select("id", col("best.original.message_id").alias("parent_id"))
    )
    return stack(
        [candidates.filter(~col("contested")).select("id", "parent_id"), best_matches]
    )


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` using pointer jumping.

    Each iteration doubles the distance covered and skips replies that have reached their root.
    """
    replies = materialize(replies)
    is_unresolved = col("climbs")
    non_roots = replies.select(col("id").alias("parent_id"), lit(True).alias("climbs"))
    paths = replies.join(non_roots, "parent_id", "left").withColumns(
        {
            "root": col("parent_id"),
            "depth": lit(1).cast("long"),
            "climbs": is_unresolved.isNotNull(),
        }
    )
    resolved_dfs = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, climbing=count_if(is_unresolved)
        )
        if not metrics["climbing"]:
            return stack([*resolved_dfs, paths]).drop("climbs")
        ancestors = stack([*resolved_dfs, paths]).select(
            "id", "root", "depth", "climbs"
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = (
            paths.filter(is_unresolved)
            .drop("climbs")
            .join(ancestors.toDF("root", "higher", "further", "climbs"), "root")
            .withColumns(
                {"root": col("higher"), "depth": col("depth") + col("further")}
            )
            .drop("higher", "further")
        )


def link_quotations(messages: DataFrame, min_chars: int = 16) -> DataFrame:
    """Thread rows of ``message_id``, ``sent_at`` and ``text`` into conversations.

    Quotes and their "... wrote:" lines are stripped from ``text``. Four columns are added or
    overwritten: ``parent_id``, ``conversation_id`` (the id of the root message), ``depth`` and
    ``position``. Positions are zero-based and ordered by depth, time and id, so a reply follows
    its parent. A conversation is never collected into a single row or task.

    The parent is the earlier message quoted at the shallowest level, so a reply to a missing
    message is linked to its nearest ancestor. If several messages contain the same passage, those
    whose quotes match the reply's nested quotes are preferred, with ties going to the earliest.
    If passages match different messages, candidates confirmed by a nested quote rank first, with
    ties broken by most quoted characters, most nested characters, then latest message. ``sent_at``
    can be any orderable type; nulls sort first and ties are broken by id.

    A passage shorter than ``min_chars`` is used only if it matches exactly one earlier message,
    either alone or together with its nested quotes.

    Null text is treated as empty, and a message with no matching quote starts a conversation. Rows
    are deduplicated by id, keeping the earliest, and rows with a null id are dropped. Other columns
    pass through, and empty input produces empty output.
    """
    row_number_col, parsed_col, reply_col, increment_col = (
        unique_column_name(messages, base_name)
        for base_name in ("copy", "parsed", "reply", "one")
    )
    dedup_window = Window.partitionBy("message_id").orderBy("sent_at", "text")
    messages = materialize(
        messages.filter(col("message_id").isNotNull())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .withColumns({parsed_col: _parse_message(sanitized_text()), "text": lit("")})
        .drop(row_number_col)
    )
    passages = messages.select(
        struct("sent_at", "message_id").alias("message"),
        col(parsed_col)["passages"].alias("passages"),
    )
    replies = _with_roots(_find_parents(passages, min_chars)).select(
        struct("*").alias(reply_col)
    )
    reply = col(reply_col)
    turns = (
        messages.join(replies, col("message_id") == reply["id"], "left")
        .withColumns(
            {
                "text": col(parsed_col)["own"],
                "parent_id": reply["parent_id"],
                "conversation_id": coalesce(reply["root"], "message_id"),
                "depth": zeroifnull(reply["depth"]),
                increment_col: lit(1),
            }
        )
        .drop(parsed_col, reply_col)
    )
    order_cols = ["depth", "sent_at", "message_id"]
    return with_offset(
        turns, "position", "conversation_id", order_cols, increment_col
    ).drop(increment_col)
