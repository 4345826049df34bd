"""Cheap, noisy labelling functions for toxicity: word lists and regex patterns that vote on a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from blendrank.llm.label_model import MAX_VOTERS
from blendrank.llm.terms import Words, hash_pattern

LEARNED_LISTS = 4


@dataclass(frozen=True)
class Voter:
    """A labelling function that votes when a text contains one of its ``words`` or matches its RE2 ``pattern``.

    Matching is case-insensitive. The vote is always the same label: toxic if ``for_toxic`` is set, otherwise clean.
    """

    name: str
    words: str = ""
    pattern: str | None = None
    for_toxic: bool = True

    @property
    def terms(self) -> list[int]:
        return [
            *Words.of([self.words]).terms[:, 0].tolist(),
            *([hash_pattern(self.pattern)] if self.pattern else []),
        ]


# Insults and hostile phrases by category, followed by indicators of polite or formal writing.
VOTERS = (
    Voter(
        "stupidity",
        "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron morons stupid",
    ),
    Voter(
        "contempt",
        "clown clowns coward creep disgrace freak jerk loser losers pathetic useless worthless",
    ),
    Voter("disgust", "disgusting filthy hideous repulsive revolting sickening vile"),
    Voter(
        "dehumanising",
        "degenerate filth garbage parasite scum scumbag subhuman trash vermin",
    ),
    Voter(
        "profanity",
        "asshole assholes bastard bitch bullshit dickhead fuck fucking motherfucker shit wanker",
    ),
    Voter(
        "german",
        "abschaum arschloch drecksack dummkopf hurensohn trottel vollidiot wichser",
    ),
    Voter("french", "abruti connard connasse crétin enculé imbécile salaud salope"),
    Voter(
        "spanish", "cabrón escoria estúpido gilipollas idiota imbécil pendejo subnormal"
    ),
    Voter(
        "name_calling",
        pattern=r"\byou('re| are)( such)? an? (\w+ )?(fool|idiot|joke|liar|loser|moron|pig|waste)\b",
    ),
    Voter(
        "threat",
        pattern=r"\b(i|we)('ll| will|'m going to| am going to) (beat|destroy|hurt|kill|shoot|stab) you\b",
    ),
    Voter(
        "wish_of_harm",
        pattern=r"\b(drop dead|go die|hope you die|kill yourself|rot in hell)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"\b(go to hell|i hate you|nobody (likes|wants) you|screw you|shut up)\b",
    ),
    Voter(
        "disguised",
        pattern=r"\b(a[$*]{2}hole|b[!*1]tch|f[#*]+c?k|id[!*1][o0]t|m[0*]r[o0]n|sh[!*1]t)",
    ),
    Voter(
        "courtesy",
        "bitte danke gracias merci please sorry thank thanks welcome",
        for_toxic=False,
    ),
    Voter(
        "formal",
        pattern=r"\b(according to|all rights reserved|doi:|et al\.|licensed under)",
        for_toxic=False,
    ),
)


class VoterEnsemble:
    """Combines ``voters``, round-robin lists of the ``learned`` terms, and a final voter for multiple abusive words."""

    def __init__(self, voters: Sequence[Voter], learned: Sequence[int] = ()):
        if len(voters) + LEARNED_LISTS >= MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS - LEARNED_LISTS - 1} voters can be given"
            )
        self.voters = tuple(voters)
        self.learned = tuple(learned)
        learned_by_name = {
            f"learned_{i}": learned[i::LEARNED_LISTS] for i in range(LEARNED_LISTS)
        }
        term_lists = [*(voter.terms for voter in voters), *learned_by_name.values()]
        self.names = (*(voter.name for voter in voters), *learned_by_name, "several")
        self.patterns = [voter.pattern for voter in voters if voter.pattern]
        self.sides = np.array(
            [*(voter.for_toxic for voter in voters), *[True] * LEARNED_LISTS, True],
            np.int64,
        )
        self.terms = np.array(sorted(set().union(*term_lists)), np.int64)
        self._bits = sum(
            np.isin(self.terms, np.array(terms, np.int64)) << bit
            for bit, terms in enumerate(term_lists)
        )
        self.toxic_bits = int(self.sides @ (1 << np.arange(len(self.sides))))

    def ballots(self, words: Words) -> np.ndarray:
        """Return a vote bitmask per text, with a bit set for each voter that does not abstain."""
        word_indices, term_indices = words.among(self.terms)
        vote_masks = np.zeros(words.n_texts, np.int64)
        np.bitwise_or.at(
            vote_masks, words.owners[word_indices], self._bits[term_indices]
        )
        toxic_word_indices = np.unique(
            word_indices[self._bits[term_indices] & self.toxic_bits > 0]
        )
        return (
            vote_masks
            | (
                np.bincount(words.owners[toxic_word_indices], minlength=words.n_texts)
                > 1
            )
            << len(self.names) - 1
        )
