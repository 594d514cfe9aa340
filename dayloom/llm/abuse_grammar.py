"""A weighted finite-state grammar for detecting abusive clauses.

Tokens are first mapped to word classes, then rewritten by a cascade of five small transducers
composed into one transition table. Weights are log-odds, summed along the path through a clause.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

Arc = tuple[Hashable, str, float]
TransitionTable = list[dict[str, Arc]]

# English lexicon by word class. A "slight" is an insult that also has benign meanings.
WORD_CLASSES = {
    "insult": """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass
        loser losers moron morons nitwit scumbag""",
    "slight": """clown coward creep disgusting dumb filth fool freak garbage jerk pathetic pig scum
        stupid trash ugly useless vermin vile worthless""",
    "intent": "deserve deserves going gonna i'll shall should want we'll will",
    "harm": "beat burn destroy die hang hurt kill murder punch shoot stab strangle torture",
    "target": """he he's her him she she's them they they're u ur you you're your yourself
        yourselves""",
    "negator": """ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not
        shouldn't wasn't weren't won't wouldn't""",
    "reporter": """according alleged called claimed claims quoted reported said says shouted told
        tweeted wrote yelled""",
    "quote": '" “ ” „ « »',
    "stop": ". ! ? ; but however",
}
WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
OTHER, BREAK = "other", "break"

_CLAUSE_TERMINATORS = ("stop", BREAK)
_CLAUSE_WEIGHT = -4.0
_INSULT_WEIGHTS = {"insult": 3.0, "slight": 2.0}
_THREAT_WEIGHT = 3.0
_TARGET_WEIGHT = 3.0
_NEGATION_WEIGHT = -4.0
_REPORT_WEIGHT = -3.0
# Number of tokens in the scope of an intent word or a negation.
_SCOPE_TOKENS = 4


class Transducer(NamedTuple):
    """A deterministic transducer; `step(state, symbol)` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` to `second` and summing weights."""

    def step(state: tuple, symbol: str) -> Arc:
        first_state, first_output, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), output, first_weight + second_weight

    return Transducer((first.start, second.start), step)


def build_cascade() -> list[Transducer]:
    """Return the insult, threat, negation, reported speech and target transducers, in order."""
    return [
        Transducer(None, _step_insult),
        Transducer(0, _step_threat),
        Transducer(0, _step_negation),
        Transducer((False, False), _step_reported_speech),
        Transducer((False, None), _step_target),
    ]


def compile_grammar() -> TransitionTable:
    """Compile the cascade into a transition table of reachable states. The start state is 0."""
    transducer = reduce(compose, build_cascade())
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = {}
        for symbol in (*WORD_CLASSES, OTHER, BREAK):
            state, output, weight = transducer.step(states[len(table)], symbol)
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            arcs[symbol] = state_ids[state], output, weight
        table.append(arcs)
    return table


def match_clauses(
    table: TransitionTable, symbols: Iterable[str]
) -> Iterator[tuple[str, float]]:
    """Yield (pattern, log-odds) for each matching clause. `symbols` must end with `BREAK`."""
    state, log_odds = 0, 0.0
    for symbol in symbols:
        state, pattern, weight = table[state][symbol]
        log_odds += weight
        if pattern:
            yield pattern, log_odds
            log_odds = 0.0


def _step_insult(state: None, symbol: str) -> Arc:
    if symbol in _INSULT_WEIGHTS:
        return state, "insult", _INSULT_WEIGHTS[symbol]
    return state, symbol, 0.0


def _step_threat(reach: int, symbol: str) -> Arc:
    """Emit a threat when a harm word is within the scope of an intent word."""
    if symbol == "harm" and reach:
        return 0, "threat", _THREAT_WEIGHT
    return _update_scope(reach, symbol, "intent"), symbol, 0.0


def _step_negation(reach: int, symbol: str) -> Arc:
    if symbol in ("insult", "threat") and reach:
        return reach, "negated", _NEGATION_WEIGHT
    return _update_scope(reach, symbol, "negator"), symbol, 0.0


def _update_scope(reach: int, symbol: str, trigger: str) -> int:
    if symbol == trigger:
        return _SCOPE_TOKENS
    return 0 if symbol in _CLAUSE_TERMINATORS else max(reach - 1, 0)


def _step_reported_speech(state: tuple[bool, bool], symbol: str) -> Arc:
    """Down-weight insults and threats inside reported speech or quotations.

    Reported speech ends with the clause; a quotation ends at the closing quote or end of line.
    """
    in_report, in_quote = state
    if symbol in ("insult", "threat") and (in_report or in_quote):
        return state, "reported", _REPORT_WEIGHT
    in_report = symbol == "reporter" or (
        in_report and symbol not in _CLAUSE_TERMINATORS
    )
    in_quote = symbol != BREAK and in_quote != (symbol == "quote")
    return (in_report, in_quote), symbol, 0.0


def _step_target(state: tuple[bool, str | None], symbol: str) -> Arc:
    """At the end of a clause, emit its most severe pattern and whether it targets someone."""
    has_target, most_severe = state
    if symbol not in _CLAUSE_TERMINATORS:
        matches = [
            p
            for p in ("threat", "insult", "reported", "negated")
            if p in (most_severe, symbol)
        ]
        return (
            (has_target or symbol == "target", matches[0] if matches else None),
            "",
            0.0,
        )
    if has_target and most_severe in ("insult", "threat"):
        return (False, None), f"aimed {most_severe}", _CLAUSE_WEIGHT + _TARGET_WEIGHT
    return (False, None), most_severe or "", _CLAUSE_WEIGHT if most_severe else 0.0
