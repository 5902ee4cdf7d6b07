"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, target state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer with numbered states and start state 0. ``arcs[state][symbol]`` lists the outgoing transitions."""

    alphabet: Sequence[str]
    arcs: Sequence[dict[str, list[Arc]]]
    accepting: Sequence[bool]

    @classmethod
    def build(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition_fn: Callable[[Hashable, str], Iterable[Arc]],
        is_accepting: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start`` via ``transition_fn``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for output, weight, target in transition_fn(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs[-1][symbol].append((output, weight, state_ids[target]))
        return cls(alphabet, arcs, [is_accepting(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies ``other`` to the output of this one."""

        def compose_arcs(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, target in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_target in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (target, other_target)

        return self.build(
            self.alphabet,
            (0, 0),
            compose_arcs,
            lambda pair: self.accepting[pair[0]] and other.accepting[pair[1]],
        )

    def best_paths(
        self, tokens: Iterable[tuple[str, str]], output_label: str
    ) -> dict[str, float]:
        """Return, per word, the maximum weight of an accepting path that emits ``output_label`` for it.

        Runs a Viterbi search over (word, symbol) pairs. A forward pass scores path prefixes and a backward pass scores
        suffixes, so the runtime is linear in the number of tokens regardless of how many can be labelled.
        """
        trellis, forward, interned = [], ((0, 1.0),), {}
        for word, symbol in tokens:
            trellis.append((word, symbol, forward))
            next_forward = {}
            for state, weight in forward:
                for _, arc_weight, target in self.arcs[state][symbol]:
                    next_forward[target] = max(
                        next_forward.get(target, 0.0), weight * arc_weight
                    )
            # The same few state sets recur, so intern them to save memory on long clauses.
            forward = interned.setdefault(
                state_weights := tuple(next_forward.items()), state_weights
            )
        best = {}
        backward = {state: 1.0 for state, _ in forward if self.accepting[state]}
        for word, symbol, forward in reversed(trellis):
            prev_backward = {}
            for state, weight in forward:
                for output, arc_weight, target in self.arcs[state][symbol]:
                    if target in backward and output == output_label:
                        best[word] = max(
                            best.get(word, 0.0), weight * arc_weight * backward[target]
                        )
                    elif target in backward:
                        prev_backward[state] = max(
                            prev_backward.get(state, 0.0), arc_weight * backward[target]
                        )
            backward = prev_backward
        return best
