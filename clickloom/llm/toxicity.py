"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A match's weight is its term strength multiplied by its context factors. A text's log-odds are a bias plus the sum of
its clause weights. Strengths are initialized from a small English lexicon. Training on labelled texts adjusts them
and adds words and stems from any other language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.abuse_grammar import CUES, Grammar
from clickloom.llm.columns import sigmoid
from clickloom.llm.labels import MAX_LABELLED_ROWS, sample_labelled_texts
from clickloom.llm.logistic import Feature, fit_logistic
from clickloom.llm.per_text import map_text
from clickloom.scratch import materialize_parquet

# Seed lexicon: English insults, words that are insulting only when directed at someone, and their initial log-odds.
INSULTS = "asshole* bastard* bitch* cretin* dumbass fucker* idiot* imbecil* jackass moron* nitwit* scum scumbag* shithead"
MILD_INSULTS = "clown creep disgusting dumb filthy fool freak garbage jerk loser losers pathetic stupid trash ugly worthless"
SEED_STRENGTHS = {
    **dict.fromkeys(INSULTS.split(), 4.0),
    **dict.fromkeys(MILD_INSULTS.split(), 2.5),
    **dict.fromkeys(CUES["violence"].split(), 5.0),
}
SEED_BIAS = -3.0

STEM_LENGTHS = (5, 6, 7)
# Minimum toxicity odds multiplier and log-likelihood ratio for a term to become a candidate feature.
MIN_ODDS_RATIO = 4.0
MIN_EVIDENCE = 6.0
LASSO, RIDGE = 0.1, 0.1

# Also match unclosed quotations, to avoid rescanning the rest of the line from every later opening quote.
QUOTATION_PATTERN = re.compile(r'["“«][^"”»\n]*+(?P<closing>["”»])?')
CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|["“”«»,.!?;]""")


@dataclass(frozen=True)
class ToxicityModel:
    """``strengths`` maps terms to log-odds. A term is a lowercase word, or a stem (see `STEM_LENGTHS`) plus ``*``."""

    strengths: Mapping[str, float] = field(default_factory=SEED_STRENGTHS.copy)
    bias: float = SEED_BIAS
    grammar: Grammar = field(default_factory=Grammar)

    def clauses(self, text: Column | str) -> Column:
        """Return all matched clauses, each with ``start`` and ``end`` code point offsets and a ``weight``."""
        matcher = _Matcher(self.grammar, self.strengths)
        strengths = dict(self.strengths)

        def score_clauses(text: str) -> list[tuple]:
            return [
                (
                    *span,
                    sum(
                        strengths[term] * weight
                        for term, weight in context_weights.items()
                    ),
                )
                for span, context_weights in matcher.clauses(text)
            ]

        return map_text(
            text, score_clauses, "array<struct<start: long, end: long, weight: double>>"
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic_clauses`` and a ``score`` from 0 to 1, replacing any existing columns with those names.

    Only ``text`` is read, so duplicate rows get equal scores. Null or empty text gets no clauses and the minimum score.
    """
    log_odds = F.aggregate(
        "toxic_clauses", F.lit(model.bias), lambda acc, clause: acc + clause["weight"]
    )
    return docs.withColumn("toxic_clauses", model.clauses("text")).withColumn(
        "score", sigmoid(log_odds)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_rows: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Fit term strengths to ``labels.toxic`` on at most ``max_rows`` texts, extending ``base_model`` with new terms.

    Every term that meets `MIN_ODDS_RATIO` and `MIN_EVIDENCE` is a candidate, with no cap on their number. Terms are
    fitted jointly with their context weights, so a word that merely co-occurs with insults gets zero strength. If
    there are no labelled texts, the result equals ``base_model``.
    """
    base_model = base_model or ToxicityModel()
    sample = materialize_parquet(sample_labelled_texts(docs, labels, "toxic", max_rows))
    terms = list(dict.fromkeys([*base_model.strengths, *_find_candidate_terms(sample)]))
    matcher = _Matcher(base_model.grammar, terms)
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def extract_features(text: str) -> list[tuple]:
        totals = Counter()
        for _, context_weights in matcher.clauses(text):
            totals.update(context_weights)
        return [(term_to_id[term], weight) for term, weight in totals.items()]

    matches = map_text(
        "text", extract_features, "array<struct<term: int, context: double>>"
    )
    table = sample.select(
        F.xxhash64("text", "label").alias("key"), "label", matches.alias("matches")
    ).toArrow()
    table = table.sort_by("key")
    row_indices = pc.list_parent_indices(table["matches"]).to_numpy()
    flat_matches = pc.list_flatten(table["matches"])
    term_ids, feature_values = (
        pc.struct_field(flat_matches, name).to_numpy() for name in ("term", "context")
    )
    end_offsets = np.cumsum(np.bincount(term_ids, minlength=len(terms)))
    features = [
        Feature(
            row_indices[indices],
            feature_values[indices],
            base_model.strengths.get(term, 0.0),
        )
        for term, indices in zip(
            terms,
            np.split(np.argsort(term_ids, kind="stable"), end_offsets)[:-1],
            strict=True,
        )
    ]
    bias, strengths = fit_logistic(
        features,
        table["label"].to_numpy(),
        lasso=LASSO,
        ridge=RIDGE,
        least_weight=0.0,
        prior_intercept=base_model.bias,
    )
    return ToxicityModel(
        {t: s for t, s in zip(terms, strengths, strict=True) if s > 0},
        bias,
        base_model.grammar,
    )


class _Matcher:
    """Apply the grammar only to clauses that contain a known term, since no other clause can match."""

    def __init__(self, grammar: Grammar, terms: Iterable[str]) -> None:
        self._machine = grammar.compile()
        self._symbols = grammar.symbols()
        self._terms = frozenset(terms)
        self._finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self._terms:
            self._finder.add_word(term.removesuffix("*"))
        self._finder.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple[tuple[int, int], Counter]]:
        """Yield the span and per-term context weights of each matched clause."""
        if not self._may_match(text):
            return
        for start, end in _clause_spans(text):
            if self._may_match(clause := text[start:end]):
                tokens = ((word, self._symbol(word)) for word in _tokenize(clause))
                context_weights = Counter()
                for word, weight in self._machine.best_paths(tokens, "match").items():
                    context_weights.update(
                        {
                            term: weight
                            for term in _expand_to_terms(word)
                            if term in self._terms
                        }
                    )
                if context_weights:
                    yield (start, end), context_weights

    def _may_match(self, text: str) -> bool:
        return bool(self._terms) and any(self._finder.iter(_normalize_text(text)))

    def _symbol(self, word: str) -> str:
        return self._symbols.get(word) or (
            "word" if self._terms.isdisjoint(_expand_to_terms(word)) else "insult"
        )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return all terms significantly associated with toxic texts, most significant first."""
    class_counts = dict(sample.groupBy("label").count().collect())
    if not (class_counts.get(0) and class_counts.get(1)):
        return []
    base_rate = class_counts[1] / (class_counts[0] + class_counts[1])
    terms = map_text(
        "text",
        lambda text: {
            t for word in set(_tokenize(text)) for t in _expand_to_terms(word)
        },
        "array<string>",
    )
    by_term = sample.select("label", F.explode(terms).alias("term")).groupBy("term")
    toxic = F.col("toxic")
    clean = F.col("texts") - F.col("toxic")
    total = F.col("texts")
    llr = toxic * F.log(toxic / total / base_rate) + F.zeroifnull(
        clean * F.log(clean / total / (1 - base_rate))
    )
    candidates = by_term.agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    ).filter(
        (toxic / class_counts[1] >= MIN_ODDS_RATIO * clean / class_counts[0])
        & (llr >= MIN_EVIDENCE)
    )
    return [row.term for row in candidates.orderBy(llr.desc(), "term").collect()]


def _clause_spans(text: str) -> Iterator[tuple[int, int]]:
    """Return clause spans split at sentence and line ends, never inside a closed one-line quotation of any length."""
    masked = QUOTATION_PATTERN.sub(
        lambda quotation: (
            "_" * len(quotation[0]) if quotation["closing"] else quotation[0]
        ),
        text,
    )
    return map(re.Match.span, CLAUSE_PATTERN.finditer(masked))


def _normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


def _tokenize(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(_normalize_text(text))


def _expand_to_terms(word: str) -> list[str]:
    return [
        word,
        *[f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)],
    ]
