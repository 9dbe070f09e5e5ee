"""A grammar for detecting abusive clauses, composed of five small weighted finite-state transducers.

Each transducer consumes the output symbols of the previous one. Weights multiply along a path, and the product at the
end of a clause is its abuse score: 0 for no match, 1 for an untargeted insult, higher if it targets a person, and much
lower if it is negated or in reported speech. See Mohri, "Weighted Automata Algorithms" (2009), for composition.
"""

import re
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

SYMBOLS = range(13)
(
    OTHER,
    INSULT,
    INTENT,
    VIOLENCE,
    THREAT,
    TARGET,
    NEGATION,
    SPEAKER,
    SAYING,
    QUOTE,
    PAUSE,
    END,
    LINE_END,
) = SYMBOLS
_ENDS, _ABUSE = (END, LINE_END), (INSULT, THREAT)

WORD_PATTERN = r"[^\W\d_]+(?:'[^\W\d_]+)?"
_TOKEN_PATTERN = re.compile(WORD_PATTERN + r'|[",:.!?;\n]')
_QUOTE_PATTERN = re.compile(r'("[^"\n]*")|"')
_QUOTE_REPLACEMENTS = {"’": "'", "“": '"', "”": '"', "„": '"', "«": '"', "»": '"'}

# The grammar's closed word classes in English, plus a seed list of insults. A trailing ``*`` matches any suffix.
_WORDS_BY_SYMBOL = {
    INSULT: "asshole* bastard* bitch* cretin* dumbass* idiot* imbecile* jerk jerks moron* scumbag* stupid",
    INTENT: "deserve deserves going gonna hope i'll must shall should wanna want we'll will",
    VIOLENCE: "beat burn choke die hang hanged hurt kill killed murder punch shoot shot stab strangle",
    TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't never nobody not wasn't weren't won't wouldn't",
    SPEAKER: "i i've we we've",
    SAYING: "accused alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
    QUOTE: '"',
    PAUSE: ", : but however",
    END: ". ! ? ;",
}

# The scope of each cue in words, and the multiplier that each pattern applies to a clause's weight.
_INTENT_REACH = 3
_NEGATION_REACH = 4
_SAYING_REACH = 7
_FURTHER_INSULT = 1.5
_AIMED_INSULT = 2.0
_THREAT = 3.0
_IDLE_THREAT = 0.03
_DENIED = 0.04
_REPORTED = 0.06
_MAX_INSULT_COUNT = 3

# A transition on one input symbol: (next state, output symbol, weight).
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with transition table ``arcs[state][symbol]`` and initial state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def build(
        cls, initial_state: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``initial_state`` via ``transition``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for next_state, output_symbol, weight in (
                transition(state, symbol) for symbol in SYMBOLS
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output_symbol, weight))
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer.build((0, 0), transition)

    def clause_weights(self, symbols: Iterable[int]) -> list[float]:
        """Return the weight of each matching clause."""
        weights, state, product = [], 0, 1.0
        for symbol in (*symbols, LINE_END):
            state, _, weight = self.arcs[state][symbol]
            product *= weight
            if symbol in _ENDS:
                if product:
                    weights.append(product)
                product = 1.0
        return weights


class Lexicon(dict):
    """A token-to-symbol mapping that extends the built-in vocabulary with ``insults``. Lookups are cached."""

    def __init__(self, insults: Iterable[str] = ()) -> None:
        builtin_terms = {
            term: symbol
            for symbol, terms in _WORDS_BY_SYMBOL.items()
            for term in terms.split()
        }
        self._terms = {
            **dict.fromkeys(insults, INSULT),
            **builtin_terms,
            "\n": LINE_END,
        }

    def __missing__(self, token: str) -> int:
        self[token] = self._terms.get(
            token, INSULT if token.startswith(self._stems) else OTHER
        )
        return self[token]

    @cached_property
    def _stems(self) -> tuple[str, ...]:
        return tuple(term[:-1] for term in self._terms if term.endswith("*"))


def tokens(text: str | None) -> list[str]:
    """Tokenize ``text`` into lowercase words and clause punctuation, dropping quotes unmatched within their line."""
    text = (text or "").lower()
    for typographic_quote, ascii_quote in _QUOTE_REPLACEMENTS.items():
        text = text.replace(typographic_quote, ascii_quote)
    if '"' in text:
        text = _QUOTE_PATTERN.sub(r"\1 ", text)
    return _TOKEN_PATTERN.findall(text)


def build_clause_grammar() -> Transducer:
    """Compose the full grammar into a single transducer."""
    transducers = [
        Transducer.build((0, False), _threat_transition),
        Transducer.build((0, False), _insult_transition),
        Transducer.build((False, False, False), _target_transition),
        Transducer.build((0, None), _negation_transition),
        Transducer.build(False, _self_quote_transition).then(
            Transducer.build((0, False, None), _reported_speech_transition)
        ),
    ]
    return reduce(Transducer.then, transducers)


def _threat_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Emit a threat when a violence term falls within the scope of an intent cue, as in "going to hurt"."""
    remaining_scope, has_threat = state
    if symbol in _ENDS:
        return (0, False), symbol, 1.0
    if symbol == INTENT:
        return (_INTENT_REACH, has_threat), OTHER, 1.0
    if symbol == VIOLENCE and remaining_scope:
        return (0, True), THREAT, 1.0 if has_threat else _THREAT
    return (
        (max(remaining_scope - 1, 0), has_threat),
        OTHER if symbol == VIOLENCE else symbol,
        1.0,
    )


def _insult_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Match clauses that contain an insult or a threat. Each additional insult increases the weight, up to a cap."""
    insult_count, has_threat = state
    if symbol in _ENDS:
        return (0, False), symbol, float(insult_count > 0 or has_threat)
    if symbol == INSULT and insult_count < _MAX_INSULT_COUNT:
        return (
            (insult_count + 1, has_threat),
            symbol,
            _FURTHER_INSULT if insult_count else 1.0,
        )
    return (insult_count, has_threat or symbol == THREAT), symbol, 1.0


def _target_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Upweight insults in clauses that mention a person; downweight untargeted threats like "I will kill the job"."""
    has_target, has_insult, has_threat = state
    if symbol in _ENDS:
        weight = (
            _AIMED_INSULT
            if has_target and has_insult
            else _IDLE_THREAT if has_threat and not (has_target or has_insult) else 1.0
        )
        return (False, False, False), symbol, weight
    return (
        (
            has_target or symbol == TARGET,
            has_insult or symbol == INSULT,
            has_threat or symbol == THREAT,
        ),
        symbol,
        1.0,
    )


def _negation_transition(state: tuple[int, bool | None], symbol: int) -> Arc:
    """Mask negated abuse and downweight the clause if all of its abuse is negated. A pause ends the negation scope."""
    remaining_scope, all_negated = state
    if symbol in _ENDS:
        return (0, None), symbol, _DENIED if all_negated else 1.0
    if symbol in _ABUSE:
        return (
            ((remaining_scope, all_negated is not False), OTHER, 1.0)
            if remaining_scope
            else ((0, False), symbol, 1.0)
        )
    remaining_scope = (
        _NEGATION_REACH
        if symbol == NEGATION
        else 0 if symbol == PAUSE else max(remaining_scope - 1, 0)
    )
    return (remaining_scope, all_negated), symbol, 1.0


def _self_quote_transition(after_speaker: bool, symbol: int) -> Arc:
    """Mask first-person reporting verbs, as in "I told you", so that they do not count as reported speech."""
    is_masked = symbol == SPEAKER or after_speaker and symbol == SAYING
    return symbol == SPEAKER, OTHER if is_masked else symbol, 1.0


def _reported_speech_transition(
    state: tuple[int, bool, bool | None], symbol: int
) -> Arc:
    """Downweight a clause if all of its abuse is quoted or closely follows a reporting verb. A newline ends a quote."""
    remaining_scope, in_quote, all_reported = state
    if symbol in _ENDS:
        return (
            (0, in_quote and symbol == END, None),
            symbol,
            _REPORTED if all_reported else 1.0,
        )
    if symbol in _ABUSE:
        return (
            (
                remaining_scope,
                in_quote,
                all_reported is not False and (remaining_scope > 0 or in_quote),
            ),
            symbol,
            1.0,
        )
    if symbol == QUOTE:
        return (0, not in_quote, all_reported), symbol, 1.0
    return (
        (
            _SAYING_REACH if symbol == SAYING else max(remaining_scope - 1, 0),
            in_quote,
            all_reported,
        ),
        symbol,
        1.0,
    )
