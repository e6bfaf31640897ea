"""Line dedup against a version that compares every line with all that stay."""

import random

import pytest

from forkline.llm import lines


def within_one_word(one, other):
    short, long = sorted((one, other), key=len)
    if len(long) < lines.MIN_WORDS or len(long) - len(short) > 1:
        return False
    if len(long) == len(short):
        return sum(a != b for a, b in zip(one, other)) <= 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def stay(texts):
    """The lines of each text that stay."""
    kept, seen, result = [], set(), []
    for text in texts:
        own = []
        for line in text.split("\n"):
            words = line.split()
            if not words:
                own.append(line)
            elif line not in seen:
                seen.add(line)
                if not any(within_one_word(words, k) for k in kept):
                    kept.append(words)
                    own.append(line)
        result.append("\n".join(own))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_random_lines_stay_as_when_compared_one_by_one(docs, seed):
    random.seed(seed)
    grown = [[random.choice("abcdefgh") for _ in range(random.choice((6, 7, 8, 9, 12)))] for _ in range(12)]
    for _ in range(300):  # edits of earlier lines, so that chains and families arise
        words = list(random.choice(grown))
        at = random.randrange(len(words))
        words[at:at + random.choice((0, 1, 1))] = random.choice(([], ["x"], [random.choice("abcdefgh")]))
        grown.append(words)
    random.shuffle(grown)
    texts = ["\n".join(" ".join(w) for w in grown[i:i + 6]) for i in range(0, len(grown), 6)]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs(*enumerate(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == stay(texts)


def test_a_line_far_from_all_that_stay_is_kept(docs):
    words = [f"w{i}" for i in range(12)]
    chain = [" ".join(["x"] * i + words[i:]) for i in range(8)]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs(*enumerate(chain))).collect()}
    assert [found[i] for i in range(8)] == [line if i % 2 == 0 else "" for i, line in enumerate(chain)]
