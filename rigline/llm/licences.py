"""Licence scans by the Dice coefficient of word bigrams, in built-in expressions only.

Every sentence, line and paragraph is a passage, and so is the whole text. Its words are its runs of
letters and digits in lower case, so punctuation, comment marks and wrapping do not matter. A number
such as 2.1 is one word. Each template is also compared with every *window*: a run of as many words
as it has, across any breaks.

Exact bounds spare nearly all comparisons: a text must hold a key bigram of some template, a passage
can only match templates with about as many bigrams as it has, and a window must hold enough of its
template's. The scan is one projection without any shuffle.
"""

import json
from collections.abc import Sequence
from itertools import groupby, pairwise
from os.path import commonprefix

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import column, alias_columns
from rigline.llm.columns import let, exclude_shadowed_columns, sanitize_text
from rigline.llm.licence_templates import TEMPLATES, Template

# The templates are part of the plan, and so travel to every task.
MAX_TEMPLATE_CHARS = 4_000_000

_TERM_PATTERN = r"[\p{L}\p{N}]++(?:(?<=[0-9])\.[0-9]++)*+"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
# A line break followed by a line without any word.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"[.!?]\s"
_CATALOGUE_TYPE = """ARRAY<STRUCT<
    licence: STRING, bigrams: ARRAY<STRING>, required: ARRAY<STRING>, width: INT, needed: INT>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the licences whose wording a passage of each document comes close to.

    A passage counts for its closest template only, of those whose name and version it has. A match
    weighs its shared bigrams times its Dice coefficient. Of windows that match the same words only
    the weightiest counts, so a licence is not also reported as a shorter or similar one. Returns
    ``keep``, the ``licence`` of the document's weightiest match with its ``dice``, and the sorted
    list of all ``licences`` found. Ties go to the first identifier in code point order.

    Without a match, as for null or empty text, ``licence`` and ``dice`` are null and the list is
    empty. Texts of any length are scanned whole, and repeated rows get a row each. Other columns
    are ignored whatever they are called, and an empty table gives an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters."
        )
    entries = [
        _build_catalogue_entry(template, min_dice)
        for template in dict.fromkeys(templates)
    ]
    catalogue = F.from_json(F.lit(json.dumps(entries)), _CATALOGUE_TYPE)
    keys = sorted({key for entry in entries for key in entry["keys"]})
    # The look back spares trying every key in the middle of a word.
    any_key = "(?<![a-z])" + _build_trie_regex(keys).replace(
        " ", _TERM_SEPARATOR_PATTERN
    )
    known = sorted({bigram for entry in entries for bigram in entry["bigrams"]})

    def closest(passage: Column) -> Column:
        bigrams = F.array_distinct(_extract_bigrams(passage))
        return let(bigrams, lambda own: _find_best_match(own, catalogue, min_dice))

    def matches(text: Column) -> Column:
        of_passages = F.array_compact(
            F.transform(_extract_candidate_passages(text, any_key), closest)
        )
        windows = let(
            _extract_bigrams(text),
            lambda own: _find_matching_windows(own, known, catalogue, min_dice),
        )
        both = F.concat(of_passages, let(windows, _drop_overlapping_windows))
        return F.when(text.rlike(any_key), both).otherwise(F.array())

    summary = let(let(F.lower(sanitize_text()), matches), _summarize_matches)
    carried = exclude_shadowed_columns(keep, ["licence", "dice", "licences"])
    return docs.select(*map(column, carried), F.inline(F.array(summary)))


def _build_catalogue_entry(template: Template, min_dice: float) -> dict:
    """A template's distinct bigrams, its length in bigrams, and what a match must share."""

    def bigrams_of(text: str) -> list[str]:
        return [
            " ".join(pair)
            for pair in pairwise(regex.findall(_TERM_PATTERN, text.lower()))
        ]

    if not (in_order := bigrams_of(template.text)):
        raise ValueError(f"The template {template.text!r} has fewer than two words.")
    bigrams = sorted(set(in_order))
    required = [bigram for phrase in template.must_say for bigram in bigrams_of(phrase)]
    if not set(required) <= set(bigrams):
        raise ValueError(
            f"The template {template.text!r} does not say {template.must_say}."
        )
    keys = _select_key_bigrams(bigrams, min_dice)
    needed = len(bigrams) - len(keys) + 1
    if telling := bigrams_of("".join(template.must_say[:1])):
        # Any required bigram is key enough. Long ones and those with a number are rare in prose.
        keys = [max(telling, key=lambda bigram: len(bigram) + 3 * bigram[-1].isdigit())]
    return {
        "licence": template.licence,
        "bigrams": bigrams,
        "required": required,
        "width": len(in_order),
        "needed": needed,
        "keys": keys,
    }


def _select_key_bigrams(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """The template's longest bigrams: so many that a passage with none of them cannot match it."""
    keys, others = [], sorted(bigrams, key=len)
    while 2 * len(others) / (len(others) + len(bigrams)) >= min_dice:
        keys.append(others.pop())
    return keys


def _build_trie_regex(texts: Sequence[str]) -> str:
    """A pattern that finds any of the sorted texts, and reads what they begin with only once."""
    shared = commonprefix(texts)
    rests = [text.removeprefix(shared) for text in texts]
    if not all(rests):
        return shared
    branches = (
        _build_trie_regex(list(alike))
        for _, alike in groupby(rests, key=lambda rest: rest[0])
    )
    return f"{shared}(?:{'|'.join(branches)})"


def _extract_candidate_passages(text: Column, any_key: str) -> Column:
    """The text and its distinct passages with a key bigram. One without is not cut any further."""

    def parts(passages: Column, separator: str) -> Column:
        cut = F.flatten(
            F.transform(passages, lambda passage: F.split(passage, separator))
        )
        return F.filter(cut, lambda part: part.rlike(any_key))

    def with_parts(passages: Column, separator: str) -> Column:
        return let(
            passages, lambda wholes: F.array_union(wholes, parts(wholes, separator))
        )

    inner = with_parts(
        with_parts(parts(F.array(text), _PARAGRAPH_BREAK_PATTERN), "\n"),
        _SENTENCE_END_PATTERN,
    )
    return F.array_union(inner, F.array(text))


def _extract_bigrams(text: Column) -> Column:
    """The text's bigrams in order, with repeats."""

    def pairs(words: Column) -> Column:
        seconds = F.slice(words, 2, F.size(words))
        return F.transform(seconds, lambda word, i: F.concat_ws(" ", words[i], word))

    return let(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), pairs)


def _find_best_match(bigrams: Column, catalogue: Column, min_dice: float) -> Column:
    """The passage's match with the greatest Dice coefficient, or null."""

    def may_match(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return (2 * F.least(*sizes) / sum(sizes) >= min_dice) & _has_required_bigrams(
            bigrams, template
        )

    matches = F.transform(
        F.filter(catalogue, may_match), lambda one: _score_match(bigrams, one)
    )
    return F.array_min(
        F.filter(matches, lambda found: -found["minus_dice"] >= min_dice)
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(
        template["required"], lambda bigram: F.array_contains(bigrams, bigram)
    )


def _score_match(bigrams: Column, template: Column) -> Column:
    """How close distinct bigrams come to a template. Matches sort closest first."""

    def scored(shared: Column) -> Column:
        dice = 2 * shared / (F.size(bigrams) + F.size(template["bigrams"]))
        fields = {
            "minus_dice": -dice,
            "licence": template["licence"],
            "weight": shared * dice,
        }
        return F.struct(*alias_columns(fields))

    return let(F.size(F.array_intersect(bigrams, template["bigrams"])), scored)


def _find_matching_windows(
    bigrams: Column, known: Sequence[str], catalogue: Column, min_dice: float
) -> Column:
    """All windows of the text that match their template. ``known`` has all templates' bigrams."""

    def among(present: Column) -> Column:
        def may_match(template: Column) -> Column:
            shared = F.size(F.array_intersect(template["bigrams"], present))
            return _has_required_bigrams(present, template) & (
                shared >= template["needed"]
            )

        def around(places: Column) -> Column:
            candidates = F.filter(catalogue, may_match)
            return F.transform(
                candidates,
                lambda one: _match_sliding_windows(one, bigrams, places, min_dice),
            )

        places = F.transform(
            bigrams, lambda one, i: F.when(F.array_contains(present, one), i)
        )
        return F.flatten(let(F.array_compact(places), around))

    all_known = F.from_json(F.lit(json.dumps(known)), "ARRAY<STRING>")
    return let(F.array_intersect(all_known, bigrams), among)


def _match_sliding_windows(
    template: Column, bigrams: Column, places: Column, min_dice: float
) -> Column:
    """One template's matching windows. A *hit* is one of the ``places`` that has a bigram of it."""
    wanted = template["bigrams"]
    width = template["width"]
    needed = template["needed"]
    last_start = F.greatest(F.size(bigrams) - width, F.lit(0))

    def match(start: Column, next_hits: Column) -> Column:
        def placed(found: Column) -> Column:
            return F.struct(
                (-found["weight"]).alias("minus_weight"),
                found.alias("match"),
                next_hits[0].alias("first"),
                F.array_max(F.filter(next_hits, lambda hit: hit < start + width)).alias(
                    "last"
                ),
            )

        def compared(own: Column) -> Column:
            return F.when(
                _has_required_bigrams(own, template),
                let(_score_match(own, template), placed),
            )

        return let(F.array_distinct(F.slice(bigrams, start + 1, width)), compared)

    def around(hits: Column) -> Column:
        def with_first_hit(hit: Column, i: Column) -> Column:
            """The windows that begin after the hit before, and still reach the hits they need."""
            after_previous = F.coalesce(F.get(hits, i - 1) + 1, F.lit(0))
            earliest = F.greatest(after_previous, hits[i + needed - 1] - width + 1)
            latest = F.least(hit, last_start)
            starts = F.when(earliest <= latest, F.sequence(earliest, latest)).otherwise(
                F.array()
            )
            return F.transform(
                starts, lambda start: match(start, F.slice(hits, i + 1, width))
            )

        firsts = F.slice(hits, 1, F.greatest(F.size(hits) - needed + 1, F.lit(0)))
        return F.flatten(F.transform(firsts, with_first_hit))

    hits = F.filter(places, lambda place: F.array_contains(wanted, bigrams[place]))
    return F.filter(
        let(hits, around), lambda found: -found["match"]["minus_dice"] >= min_dice
    )


def _drop_overlapping_windows(windows: Column) -> Column:
    """The matches of the windows, taken weightiest first, whose hits overlap with none taken."""

    def take(taken: Column, window: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= window["last"]) & (
                window["first"] <= other["last"]
            )

        return F.when(F.exists(taken, overlaps), taken).otherwise(
            F.concat(F.array(window), taken)
        )

    def choose(rivals: Column) -> Column:
        return F.aggregate(F.sort_array(rivals), F.slice(rivals, 1, 0), take)["match"]

    return F.flatten(F.transform(_cluster_overlapping_windows(windows), choose))


def _cluster_overlapping_windows(windows: Column) -> Column:
    """The windows in runs that overlap no other run, so that each notice is settled by itself."""

    def between_gaps(in_order: Column, lasts: Column) -> Column:
        def at_gap(window: Column, i: Column) -> Column:
            return F.when((i == 0) | (window["first"] > F.get(lasts, i - 1)), i)

        def cut(starts: Column) -> Column:
            def cluster(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(in_order))
                return F.slice(in_order, start + 1, end - start)

            return F.transform(starts, cluster)

        return let(F.array_compact(F.transform(in_order, at_gap)), cut)

    keyed = F.transform(
        windows, lambda window: F.struct(window["first"], window.alias("window"))
    )
    by_first = F.sort_array(keyed)["window"]
    lasts = F.sort_array(windows["last"])
    return let(
        by_first, lambda in_order: let(lasts, lambda ends: between_gaps(in_order, ends))
    )


def _summarize_matches(matches: Column) -> Column:
    weighed = F.transform(
        matches, lambda found: F.struct(-found["weight"], found.alias("match"))
    )
    best = F.array_min(weighed)["match"]
    return F.struct(
        best["licence"].alias("licence"),
        (-best["minus_dice"]).alias("dice"),
        F.sort_array(F.array_distinct(matches["licence"])).alias("licences"),
    )
