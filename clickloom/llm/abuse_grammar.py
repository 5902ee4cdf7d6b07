"""Grammar for detecting abusive clauses, composed of five weighted transducers.

The insult and threat transducers tag one word of a clause as the ``match``. The target, negation and
reported-speech transducers pass the tag through and scale its weight based on context.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from clickloom.llm.transducers import Arc, Transducer

# English cue words, keyed by grammar symbol.
CUES = {
    "violence": "beat burn choke destroy hang hunt hurt kill murder punch rape shoot stab strangle torture",
    "intent": "gonna going i'd i'll shall should wanna want we'll will",
    "target": "he he's her him she she's them they they're u you you're your yourself yourselves",
    "negation": "ain't aren't don't hardly isn't never no nobody nor not wasn't weren't won't wouldn't",
    "report": "according alleged called calling calls claimed claims quoted reported said says shouted told wrote",
    "speaker": "i we",
    "contrast": "although but however yet",
    "quote": '" “ ” « »',
    "pause": ", . ! ? ;",
}
SYMBOLS = ("word", "insult", "match", *CUES)


@dataclass(frozen=True)
class Grammar:
    """Cue words and context weights for abuse detection.

    Attributes:
        cues: Space-separated words for each symbol in `CUES`.
        reach: Window size, in words, within which a target, negation or intent cue applies.
        aimed: Weight multiplier for a match near a reference to a person.
        negated: Weight multiplier for a negated match.
        reported: Weight multiplier for a match in quoted or reported speech.
    """

    cues: Mapping[str, str] = field(default_factory=CUES.copy)
    reach: int = 4
    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.25

    def symbols(self) -> dict[str, str]:
        return {
            word: symbol
            for symbol, words in self.cues.items()
            for word in words.split()
        }

    def compile(self) -> Transducer:
        transducers = (
            Transducer.build(SYMBOLS, False, self._insult),
            Transducer.build(
                SYMBOLS,
                ("intent", 0),
                self._threat,
                lambda state: state[0] == "matched",
            ),
            Transducer.build(SYMBOLS, ("target", 0), self._target),
            Transducer.build(SYMBOLS, 0, self._negation),
            Transducer.build(SYMBOLS, "direct", self._reported_speech),
        )
        return reduce(Transducer.compose, transducers)

    def _insult(self, matched: bool, symbol: str) -> Iterator[Arc]:
        """Tag at most one insult per path as the match."""
        yield symbol, 1.0, matched
        if symbol == "insult" and not matched:
            yield "match", 1.0, True

    def _threat(self, state: Hashable, symbol: str) -> Iterator[Arc]:
        """Match an intent, violence, target sequence. Accept only paths with exactly one insult or threat match."""
        phase, remaining = state
        if symbol == "match":
            if phase == "intent":
                yield symbol, 1.0, ("matched", 0)
        elif phase == "intent":
            yield symbol, 1.0, (
                phase,
                (
                    self.reach
                    if symbol == "intent"
                    else _decay_cue_window(remaining, symbol)
                ),
            )
            if symbol == "violence" and remaining:
                yield "match", 1.0, ("victim", self.reach)
        elif phase == "matched" or symbol == "target":
            yield symbol, 1.0, ("matched", 0)
        elif _decay_cue_window(remaining, symbol):
            yield symbol, 1.0, (phase, remaining - 1)

    def _target(self, state: Hashable, symbol: str) -> Iterator[Arc]:
        """Apply ``aimed`` once if a target closely precedes or follows the match. The state tracks which came last."""
        last_seen, remaining = state
        if last_seen == "both" or symbol not in ("target", "match"):
            yield symbol, 1.0, (last_seen, max(remaining - 1, 0))
        elif remaining and symbol != last_seen:
            yield symbol, self.aimed, ("both", 0)
        else:
            yield symbol, 1.0, (symbol, self.reach)

    def _negation(self, remaining: int, symbol: str) -> Iterator[Arc]:
        weight = self.negated if symbol == "match" and remaining else 1.0
        yield symbol, weight, (
            self.reach if symbol == "negation" else _decay_cue_window(remaining, symbol)
        )

    def _reported_speech(self, state: str, symbol: str) -> Iterator[Arc]:
        """Apply ``reported`` to a match inside quotes or after a reporting verb whose subject is not the speaker."""
        weight = (
            self.reported
            if symbol == "match" and state in ("quoted", "reported")
            else 1.0
        )
        if symbol == "quote":
            yield symbol, weight, "direct" if state == "quoted" else "quoted"
        elif state == "quoted" or (state == "reported" and symbol != "contrast"):
            yield symbol, weight, state
        elif symbol == "report" and state != "speaker":
            yield symbol, weight, "reported"
        else:
            yield symbol, weight, "speaker" if symbol == "speaker" else "direct"


def _decay_cue_window(remaining: int, symbol: str) -> int:
    """Return the number of words left in a cue's window after this symbol. A pause or contrast ends the window."""
    return 0 if symbol in ("pause", "contrast") else max(remaining - 1, 0)
