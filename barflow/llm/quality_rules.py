"""Quality rules as a short-circuit cascade.

Every rule is timed on a sample, where its rejections are noted too. Rules then run in the order of rejections per
second, and each sees only the texts that all earlier ones let through. The order changes the cost and which rule gets
the credit for a rejection, never the verdict. The corpus is read once and not shuffled.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.llm.arrays import binary_parts, list_parts, row_sums, to_numpy
from barflow.llm.sampling import sample_texts
from barflow.llm.text import Words, text_chunks, whole_text

Measure = Callable[["Texts"], np.ndarray]


@dataclass
class Texts:
    """A chunk of texts that remembers what has been measured: `texts[n_words]` is computed once."""

    strings: pa.Array
    _words: Words | None = None
    _measured: dict[Measure, np.ndarray] = field(default_factory=dict)

    @property
    def words(self) -> Words:
        if self._words is None:
            self._words = Words.of(self.strings)
        return self._words

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._measured:
            self._measured[measure] = measure(self).astype(np.int64)
        return self._measured[measure]

    def take(self, rows: np.ndarray) -> "Texts":
        """The texts with these numbers, and what is known of them."""
        measured = {measure: values[rows] for measure, values in self._measured.items()}
        return Texts(
            self.strings.take(rows),
            self._words and self._words.of_texts(rows),
            measured,
        )


def n_words(texts: Texts) -> np.ndarray:
    """Runs of characters other than ASCII white space."""
    return texts.words.counts


def word_chars(texts: Texts) -> np.ndarray:
    """Code points in words."""
    return texts.words.total(pc.utf8_length(texts.words.distinct).to_numpy())


def n_symbols(texts: Texts) -> np.ndarray:
    """Characters that are typical of markup and spam."""
    data, offsets = binary_parts(texts.words.distinct)
    return texts.words.total(row_sums(np.isin(data, list(b"#*$%&|<>")), offsets))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words in runs of eight that the text holds twice or more, the first occurrence included."""
    return row_sums(texts.words.in_repeated_window(8), texts.words.offsets)


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line."""
    split = pc.split_pattern(texts.strings, "\n")
    lines = pa.table({"owner": pc.list_parent_indices(split), "line": split.flatten()})
    lines = lines.filter(pc.not_equal(pc.ascii_ltrim_whitespace(lines["line"]), ""))
    distinct = lines.group_by(["owner", "line"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return np.bincount(
        to_numpy(distinct["owner"]), to_numpy(distinct["count_all"]) - 1, len(split)
    )


def n_lines(texts: Texts) -> np.ndarray:
    """Lines, blank ones included."""
    return pc.count_substring(texts.strings, "\n").to_numpy() + 1


def n_letter_words(texts: Texts) -> np.ndarray:
    """Words that hold a letter of any script."""
    return texts.words.total(texts.words.matching(r"\pL"))


def n_capital_words(texts: Texts) -> np.ndarray:
    """Words whose letters are all capitals."""
    return texts.words.total(to_numpy(pc.utf8_is_upper(texts.words.distinct)))


def n_bullet_lines(texts: Texts) -> np.ndarray:
    """Lines that start with a bullet."""
    return pc.count_substring_regex(texts.strings, r"(?m)^[ \t]*[-•‣◦▪] .*").to_numpy()


def n_ellipsis_lines(texts: Texts) -> np.ndarray:
    """Lines that trail off, as teasers do."""
    return pc.count_substring_regex(
        texts.strings, r"(?m)(\.\.\.|…)[ \t\r]*$"
    ).to_numpy()


@dataclass(frozen=True)
class Rule:
    """A named test that gives, for a chunk of texts, the mask of those that it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


STANDARD_RULES = (
    Rule("too_short", lambda t: t[n_words] < 20),
    Rule("repeated_passages", lambda t: 100 * t[n_repeat_words] > 30 * t[n_words]),
    Rule("repeated_lines", lambda t: 2 * t[n_dup_lines] > t[n_lines]),
    Rule(
        "word_length",
        lambda t: (t[word_chars] < 2 * t[n_words]) | (t[word_chars] > 15 * t[n_words]),
    ),
    Rule("symbols", lambda t: 4 * t[n_symbols] > t[n_words]),
    Rule("few_letters", lambda t: 10 * t[n_letter_words] < 6 * t[n_words]),
    Rule("shouting", lambda t: 2 * t[n_capital_words] > t[n_words]),
    Rule("bullets", lambda t: 10 * t[n_bullet_lines] > 9 * np.maximum(t[n_lines], 5)),
    Rule("teasers", lambda t: 10 * t[n_ellipsis_lines] > 3 * np.maximum(t[n_lines], 5)),
)


@dataclass(frozen=True)
class RuleProfile:
    """What a rule cost on the sample, and which of the sample's texts it rejected."""

    rule: Rule
    seconds: float
    rejected: np.ndarray


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[Measure] = (),
    *,
    sample_docs: int = 2000,
    sample_bytes: int = 16 << 20,
) -> DataFrame:
    """Judge every whole text: doc_id, one column per `report` measure, `kept`, and the rule it was `rejected_by`.

    The sample only sets the order of the rules. Each input row gives one output row, be it repeated or without an id.
    A null text is empty: all its word counts are 0, and the standard rules reject it as too short.
    """
    texts = docs.select("doc_id", whole_text())
    sample = sample_texts(texts.select("text"), sample_docs, sample_bytes)
    return run_cascade(texts, order_rules(profile_rules(sample, rules, report)), report)


def profile_rules(
    sample: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> list[RuleProfile]:
    """Run each rule alone on a bounded sample. Measures that are reported anyway cost a rule nothing."""

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = _measured(chunk, report)
            seconds = []
            verdicts = []
            for rule in rules:
                fresh = texts.take(np.arange(len(chunk)))
                began = time.thread_time()
                verdicts.append(rule.rejects(fresh))
                seconds.append(time.thread_time() - began)
            rejected = np.array(verdicts, bool).T.ravel()
            yield pa.record_batch(
                {"seconds": [np.array(seconds)], "rejected": [rejected]}
            )

    if not rules:
        return []
    found = (
        sample.select(whole_text())
        .mapInArrow(profile, "seconds array<double>, rejected array<boolean>")
        .toArrow()
    )
    seconds, rejected = (
        list_parts(column)[0].reshape(-1, len(rules)) for column in found.columns
    )
    return [
        RuleProfile(rule, seconds[:, i].sum(), rejected[:, i])
        for i, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily take the rule that rejects most of the remaining sample per second; of equals, the cheapest.

    Counting only what remains keeps a rule from ranking high for rejections that an earlier one has made already.
    """
    waiting, ordered, alive = list(profiles), [], True
    while waiting:
        merits = [
            ((p.rejected & alive).sum() / max(p.seconds, 1e-9), -p.seconds)
            for p in waiting
        ]
        best = waiting.pop(merits.index(max(merits)))
        ordered.append(best.rule)
        alive = alive & ~best.rejected
    return ordered


def run_cascade(
    texts: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """`apply_rules` in a given order, for rows of doc_id and a `whole_text`."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            survivors, rows = _measured(chunk, report), np.arange(len(chunk))
            columns = {"doc_id": chunk["doc_id"]} | {
                measure.__name__: survivors[measure] for measure in report
            }
            reasons = np.full(len(chunk), None)
            for rule in rules:
                if len(rows) and (rejected := rule.rejects(survivors)).any():
                    reasons[rows[rejected]] = rule.name
                    survivors, rows = (
                        survivors.take(np.flatnonzero(~rejected)),
                        rows[~rejected],
                    )
            rejected_by = pa.array(reasons, pa.string())
            yield pa.record_batch(
                columns | {"kept": rejected_by.is_null(), "rejected_by": rejected_by}
            )

    measures = "".join(f"{measure.__name__} long, " for measure in report)
    numbered = texts.selectExpr("CAST(doc_id AS long)", "text")
    return numbered.mapInArrow(
        judge, f"doc_id long, {measures}kept boolean, rejected_by string"
    )


def _measured(chunk: pa.RecordBatch, measures: Sequence[Measure]) -> Texts:
    texts = Texts(chunk["text"])
    for measure in measures:
        texts[measure]
    return texts
