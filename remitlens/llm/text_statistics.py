"""Counts that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from remitlens.llm.documents import WORD_PATTERN, let

REPEAT_WINDOW_WORDS = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_UPPERCASE_PATTERN = r"\p{Lu}"


def compute_text_counts(text: Column) -> Column:
    """A generator of one row of counts for a text that isn't null. Words end at ASCII white space.

    - `n_words`, and the `word_chars` in them;
    - `n_symbols` of markup, `n_non_letters` and `n_capitals` among those characters;
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words within any five in a row that the text has twice or more;
    - `n_doubled_words`: words that equal the one before.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def of_words(words: Column) -> Column:
        doubled = F.filter(words, lambda word, place: word == get(words, place - 1))
        figures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_windows(words), _count_words_in_repeated_windows),
            "n_non_letters": regexp_count(text, lit(_NON_LETTER_PATTERN)),
            "n_capitals": regexp_count(text, lit(_UPPERCASE_PATTERN)),
            "n_doubled_words": size(doubled),
        }
        return struct(
            *(figure.cast("bigint").alias(name) for name, figure in figures.items())
        )

    return inline(
        transform(array(regexp_extract_all(text, lit(WORD_PATTERN), 0)), of_words)
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW_WORDS + 1, lit(0)))
    return transform(
        firsts,
        lambda _, place: concat_ws(" ", F.slice(words, place + 1, REPEAT_WINDOW_WORDS)),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    placed = transform(
        windows, lambda window, at: struct(window.alias("window"), at.alias("at"))
    )

    def repeated_places(by_window: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (get(by_window, rank + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(by_window, has_twin)["at"])

    def covered(places: Column) -> Column:
        def new_words(place: Column, rank: Column) -> Column:
            return least(place - get(places, rank - 1), lit(REPEAT_WINDOW_WORDS))

        return aggregate(
            transform(places, new_words), lit(0), lambda total, n: total + n
        )

    # Most texts repeat no window, and finding that out needs no sort.
    in_repeats = let(let(sort_array(placed), repeated_places), covered)
    return when(_count_duplicates(windows) > 0, in_repeats).otherwise(0)
