"""Cheap, noisy labelling functions that vote toxic (1), clean (-1) or abstain (0) on a text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.toxicity.terms import TokenizedTexts

# Abusive words by category and language. A trailing asterisk matches any suffix.
LEXICONS = {
    "stupidity": "idiot* moron* stupid* imbecile* cretin* dumb dumbass* fool fools dimwit*",
    "contempt": "loser losers pathetic worthless useless clown* coward* freak freaks jerk jerks",
    "disgust": "disgusting scum scumbag* trash garbage filth* vermin vile repulsive parasite*",
    "profanity": "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* crap dickhead*",
    "german": "arschloch* dummkopf* trottel* abschaum* mistkerl* scheiß* vollidiot* versager*",
    "french": "connard* connasse* salaud* salope* abruti* crétin* imbécile* ordure* merde*",
    "spanish": "estúpid* imbécil imbéciles gilipollas cabrón cabrones pendej* escoria* mierda*",
}

# Regexes for phrases and writing styles commonly associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an?|a bunch of|a piece of|a waste of) ",
    "threat": r"(?i)\b(?:kill|hurt|beat|shoot|destroy) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|f\*\*\*|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[1!]ot)",
    "shouting": r"[A-Z]{3,}(?: [A-Z]{2,}){2,}!",
}

# (min hits, min rate) across all lexicons: vote toxic if both are met, otherwise clean.
LEVELS = {"any_term": (1, 0.3), "several_terms": (2, 0.6), "dense_terms": (2, 1.0)}
# Likewise for (min hits, window size in words). Unlike rates, bursts aren't diluted by other text.
BURSTS = {"close_pair": (2, 100), "tirade": (3, 250)}
_LEXICON_RATE = 0.4
_MINED_LEXICONS = 4


def parse_terms(entries: str) -> list[str]:
    return [
        entry[:-1] if entry.endswith("*") else f"{entry} " for entry in entries.split()
    ]


@dataclass(frozen=True)
class Voters:
    """Labelling functions: one per lexicon, pattern, and entry of ``LEVELS`` and ``BURSTS``."""

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: parse_terms(entries) for name, entries in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *LEVELS, *BURSTS, *self.patterns]

    @cached_property
    def terms(self) -> list[str]:
        return sorted({term for terms in self.lexicons.values() for term in terms})

    def with_mined(self, terms: Sequence[str]) -> Self:
        """Return a copy with ``terms`` distributed round-robin across additional lexicons."""
        mined_lexicons = {
            f"mined_{i}": terms[i::_MINED_LEXICONS] for i in range(_MINED_LEXICONS)
        }
        return replace(self, lexicons={**self.lexicons, **mined_lexicons})

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per voter."""
        tokenized = TokenizedTexts.of(texts)
        hits, votes = tokenized.hits(self.terms), []
        for terms in self.lexicons.values():
            lexicon_hits = hits.where(np.isin(self.terms, terms)[hits.term])
            votes.append(
                lexicon_hits.per_text() * tokenized.rate_of_hit >= _LEXICON_RATE
            )
        total_hits = hits.per_text()
        for min_hits, min_rate in LEVELS.values():
            votes.append(
                np.where(
                    (total_hits >= min_hits)
                    & (total_hits * tokenized.rate_of_hit >= min_rate),
                    1,
                    -1,
                )
            )
        votes += [np.where(hits.burst(*burst), 1, -1) for burst in BURSTS.values()]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes).astype(np.int8)
