"""A pattern grammar for detecting abusive clauses.

A lexicon maps each word to weighted input symbols. The insult and threat transducers each accept one
match of their pattern and mark its head word as the focus. They are composed with three transducers
that weight the focus by context: negation, reported speech, and whether the clause addresses someone.
The score of a clause is the sum of the weights of all its matches.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import regex

from ledgersieve.llm.transducers import Arc, Transducer

# OBJECT is a target that cannot be the grammatical subject, so it may appear well before its verb.
WORD, INSULT, HARM, INTENT, TARGET, OBJECT, NEGATION, REPORT, QUOTE, PAUSE, FOCUS = (
    SYMBOLS
) = "word insult harm intent target object negation report quote pause focus".split()

# A lexicon entry ending in this wildcard matches any longer word with that prefix.
SUFFIX_WILDCARD = "*"
STEM_LENGTHS = range(3, 13)

WORD_PATTERN = r"[\p{L}\p{M}]+"
CLAUSE_END_PATTERN = r'[.!?;\n。！？]+["”»]?'

NEGATION_WINDOW = 3
NEGATED_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.3
UNADDRESSED_WEIGHT = 0.5

# Words by language and role in the grammar.
_ROLES = {
    "en": {
        TARGET: "you your yours yourself yourselves u ur ya him her them",
        NEGATION: "not no never nobody neither nor hardly cannot",
        REPORT: "said says told called calls calling wrote writes claimed claims shouted quoted reported according",
        INTENT: "will ll shall gonna going should must wanna want hope",
        HARM: "kill murder shoot stab strangle hurt beat punch burn hang destroy torture",
        PAUSE: "but",
    },
    "de": {
        TARGET: "du dir dein deine",
        OBJECT: "dich euch",
        NEGATION: "nicht nie niemals niemand kein keine keinen",
        REPORT: "sagte sagt nannte nennt schrieb behauptete behauptet rief",
        INTENT: "werde werden wird will sollte",
        HARM: "töten umbringen ermorden erschießen erstechen erwürgen verprügeln foltern",
        PAUSE: "aber sondern",
    },
    "es": {
        TARGET: "tú eres usted ustedes vosotros",
        OBJECT: "te os",
        NEGATION: "no nunca jamás nadie ningún",
        REPORT: "dijo dice llamó escribió afirmó gritó según",
        INTENT: "voy vamos quiero debería",
        HARM: "matar asesinar apuñalar estrangular golpear quemar torturar",
        PAUSE: "pero sino",
    },
    "fr": {
        TARGET: "tu toi vous",
        OBJECT: "te",
        NEGATION: "pas jamais aucun aucune",
        REPORT: "dit disait écrit affirme affirmé crié selon",
        INTENT: "vais allons va veux devrait",
        HARM: "tuer poignarder frapper tabasser brûler torturer",
        PAUSE: "mais",
    },
}
_PUNCTUATION = {QUOTE: '" “ ” „ « »', PAUSE: ", :"}

# Common insults by language and weight. Lower-weighted words are only insults in some contexts.
_INSULTS = {
    "en": {
        1.0: "asshole bastard bitch cretin dumbass idiot idiot* imbecile imbecile* moron moron* scum scumbag",
        0.7: "clown disgusting dumb filthy fool freak garbage jerk loser pathetic stupid trash ugly worthless",
    },
    "de": {
        1.0: "abschaum arschloch dummkopf idiot idiot* mistkerl trottel vollidiot",
        0.7: "blöd dumm versager",
    },
    "es": {
        1.0: "cabrón cretino gilipollas idiot* imbécil imbécil* pendejo",
        0.7: "basura estúpid* inútil",
    },
    "fr": {
        1.0: "abruti abruti* connard connasse crétin idiot idiot* imbécile salaud",
        0.7: "minable ordure stupide",
    },
}

_TOKEN_PATTERN = regex.compile(rf'{WORD_PATTERN}|["“”„«»,:]')
_CONTRACTED_NOT_PATTERN = regex.compile(r"n['’]t\b")


@dataclass(frozen=True)
class Lexicon:
    """A lowercase vocabulary of ``insults``, weighted from 0 to 1, and the ``roles`` of other words."""

    insults: Mapping[str, float]
    roles: Mapping[str, str]

    @classmethod
    def of(cls, *languages: str) -> "Lexicon":
        """Merge the built-in word lists for the given languages (``en``, ``de``, ``es``, ``fr``) into one lexicon."""

        def index_by_word(tables: Iterable[Mapping]) -> dict:
            return {
                word: value
                for table in tables
                for value, words in table.items()
                for word in words.split()
            }

        insults, roles = (
            [tables[language] for language in languages]
            for tables in (_INSULTS, _ROLES)
        )
        return cls(index_by_word(insults), index_by_word([_PUNCTUATION, *roles]))

    def words(self, clause: str) -> Iterator[str]:
        """Tokenize a clause into words and punctuation, splitting negations (``isn't``) and clitics (``matarte``)."""
        for word in _TOKEN_PATTERN.findall(_CONTRACTED_NOT_PATTERN.sub(" not", clause)):
            verb, suffix = word[:-2], word[-2:]
            has_object_suffix = (
                self.roles.get(suffix) == OBJECT and self.roles.get(verb) == HARM
            )
            yield from (verb, suffix) if has_object_suffix else (word,)

    def readings(self, word: str) -> dict[str, float]:
        """Return a word's candidate symbols and their weights, using the longest matching insult entry."""
        role = self.roles.get(word, WORD)
        symbol_weights = {WORD: 1.0, HARM: 1.0} if role == HARM else {role: 1.0}
        stems = (
            word[:length] + SUFFIX_WILDCARD
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        )
        if entry := next(
            (entry for entry in (word, *stems) if entry in self.insults), None
        ):
            symbol_weights[INSULT] = self.insults[entry]
        return symbol_weights

    def cue_pattern(self) -> str:
        """Build a prefilter regex that finds a match in every lowercase clause the grammar can match."""
        harm_verbs = (word for word, role in self.roles.items() if role == HARM)
        cues = sorted(
            {
                regex.escape(entry.removesuffix(SUFFIX_WILDCARD))
                for entry in (*self.insults, *harm_verbs)
            }
        )
        return f"(?:^|[^a-z])(?:{'|'.join(cues)})"


def _insult_transition(is_found: bool, symbol: str) -> Arc | None:
    """Match exactly one word as an insult."""
    if symbol == INSULT:
        return None if is_found else Arc(True, FOCUS)
    return None if symbol == HARM else Arc(is_found, symbol)


def _threat_transition(state: str, symbol: str) -> Arc | None:
    """Match an intent word and a later harm verb that has either an adjacent target or a preceding object."""
    match state, symbol:
        case "harm", _:
            return Arc("found", symbol) if symbol in (TARGET, OBJECT) else None
        case "idle", "intent":
            return Arc("intent", symbol)
        case "intent", "harm":
            return Arc("harm", FOCUS)
        case "aimed" | "bound", "harm":
            return Arc("found", FOCUS)
        case _, "harm" | "insult":
            return None
        case ("intent" | "aimed", "object") | ("object", "intent"):
            return Arc("bound", symbol)
        case "bound", "pause":
            return Arc("intent", symbol)
        case "idle" | "object", _:
            return Arc("object" if symbol == OBJECT else "idle", symbol)
        case "intent" | "aimed", _:
            return Arc("aimed" if symbol == TARGET else "intent", symbol)
    return Arc(state, symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight a focus within ``NEGATION_WINDOW`` tokens after a negation, unless a pause intervenes."""
    remaining = {NEGATION: NEGATION_WINDOW, PAUSE: 0}.get(symbol, max(reach - 1, 0))
    return Arc(remaining, symbol, NEGATED_WEIGHT if reach and symbol == FOCUS else 1.0)


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Downweight a focus after a reporting verb or inside quotation marks."""
    transitions = {
        ("own", REPORT): "reported",
        ("own", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    weight = REPORTED_SPEECH_WEIGHT if voice != "own" and symbol == FOCUS else 1.0
    return Arc(transitions.get((voice, symbol), voice), symbol, weight)


def _target_transition(is_addressed: bool, symbol: str) -> Arc:
    """Track whether the clause addresses or refers to a person."""
    return Arc(is_addressed or symbol in (TARGET, OBJECT), symbol)


class AbuseGrammar:
    """Scores clauses using a lexicon and the composed transducers."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        context_transducers = [
            Transducer.explore(SYMBOLS, 0, _negation_transition),
            Transducer.explore(SYMBOLS, "own", _reported_speech_transition),
            Transducer.explore(
                SYMBOLS,
                False,
                _target_transition,
                lambda is_addressed: is_addressed or UNADDRESSED_WEIGHT,
            ),
        ]
        pattern_transducers = [
            Transducer.explore(
                SYMBOLS, False, _insult_transition, lambda is_found: is_found
            ),
            Transducer.explore(
                SYMBOLS, "idle", _threat_transition, lambda state: state == "found"
            ),
        ]
        self._insults, self._threats = (
            reduce(Transducer.compose, context_transducers, pattern)
            for pattern in pattern_transducers
        )

    def weigh(self, clause: str) -> tuple[float, float]:
        """Return the insult and threat scores of a lowercase clause."""
        symbol_weights = [
            self._lexicon.readings(word) for word in self._lexicon.words(clause)
        ]
        return self._insults.total_weight(symbol_weights), self._threats.total_weight(
            symbol_weights
        )
