"""Counts that describe a whole text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.binding import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def with_statistics(rows: DataFrame) -> DataFrame:
    """Replace a ``text`` that is not null by its counts, all of which are 0 if it is empty.

    * ``n_words``, ``n_distinct_words``, and ``word_chars``: the code points in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines that equal an earlier one, among the ``n_lines`` that have a word
    * ``n_repeat_words``: words in windows of eight that occur more than once, the first time included
    * ``n_capitals`` and ``n_non_letters``: such characters in words
    * ``n_letterless_words``, and ``n_short_words`` of up to three characters with a letter
    * ``n_sentence_ends``: a lone ``.``, ``!`` or ``?``; ``n_mark_runs``: places where a sign is doubled
    """
    parts = {
        "words": words("text"),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "marks": F.regexp_extract_all("text", F.lit(_NON_LETTER_PATTERN), 0),
    }
    derived = {
        "hashes": F.transform("words", lambda word: F.xxhash64(word)),
        "lettered": F.filter("words", lambda word: word.rlike(r"\p{L}")),
        "all_marks": F.array_join("marks", ""),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("all_marks", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("hashes"), _count_words_in_repeated_windows),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.length("all_marks"),
        "n_letterless_words": F.size("words") - F.size("lettered"),
        "n_short_words": F.size(F.filter("lettered", lambda word: F.length(word) <= 3)),
        "n_sentence_ends": F.size(
            F.filter("marks", lambda mark: mark.isin(".", "!", "?"))
        ),
        "n_mark_runs": F.size(F.filter("marks", lambda mark: mark.rlike(r"(\P{N})\1"))),
    }
    others = [name for name in rows.columns if name != "text"]
    split = rows.withColumns(parts).withColumns(derived)
    return split.select(
        *others, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Windows are compared by 64-bit hashes, and sorted only in the few texts that repeat one."""

    def covered(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeat,
            _count_covered_words(
                let(F.sort_array(placed), _find_repeated_window_starts)
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(hashes) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
    )
    return F.when(F.size(hashes) > REPEAT_WINDOW, let(windows, covered)).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    def has_twin(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, index - 1)["window"], F.get(ordered, index + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(ascending_starts: Column) -> Column:
    def extended(so_far: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return F.struct(
            (so_far["words"] + end - F.greatest(start, so_far["end"])).alias("words"),
            end.alias("end"),
        )

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(ascending_starts, nothing, extended)["words"]
