"""Pure-Python reference language model that predicts bit by bit and stores its counts in dictionaries."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

from xxhash import xxh64_intdigest

WORD_BIT_WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17)
BYTE_BIT_WIDTHS = (4,) * 16

# EncodedSequence is (symbols, is_training, salt); Example is (history, symbol, is_training).
EncodedSequence = tuple[Sequence[int], bool, int]
Example = tuple[tuple[int, ...], int, bool]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@cache
def code_word(symbol: int, widths: tuple[int, ...]) -> str:
    bucket = 0
    while symbol >= 2 ** widths[bucket]:
        symbol = symbol - 2 ** widths[bucket]
        bucket = bucket + 1
    return f"{bucket:04b}{symbol:0{widths[bucket]}b}"


def hash_values(values: Sequence[int], state: int = 0) -> int:
    for value in values:
        state = (state + value + 1) * 0x9E3779B97F4A7C15 % 2**64
        state = (state ^ state >> 32) * 0x9E3779B97F4A7C15 % 2**64
    return state


def generate_examples(sequence: EncodedSequence, order: int) -> Iterator[Example]:
    history = (0,) * order
    for symbol in sequence[0]:
        yield history, symbol, sequence[1]
        history = (symbol + 1, *history[:-1])


class ReferenceMixer:
    """Predict the probability of a 1 bit. Weights are keyed by predictor and gate, calibration offsets by bin."""

    def __init__(self):
        self.values = defaultdict(float)
        self.squares = Counter()
        self.gradient = Counter()

    def cost(self, counts: list[list[int]], bit: int, sample_weight: int) -> float:
        prob, log_odds, inputs = 0.5, 0, {}
        for predictor, (zeros, ones) in enumerate(counts):
            prob = (ones + 1.5 * prob) / (zeros + ones + 1.5)
            prev_log_odds = log_odds
            log_odds = math.log((prob + 1e-9) / (1 - prob + 1e-9))
            inputs[
                predictor, min((zeros + ones).bit_length(), 15), not (zeros and ones)
            ] = (log_odds - prev_log_odds)
        mixed_logit = max(
            -15,
            min(
                15,
                sum((1 + self.values[gate]) * value for gate, value in inputs.items()),
            ),
        )
        bin_index = min(int(2 * abs(mixed_logit)), 23)
        sign = (mixed_logit > 0) - (mixed_logit < 0)
        raw_prob, calibrated_prob = (
            1 / (1 + math.exp(-logit))
            for logit in (mixed_logit, mixed_logit + sign * self.values[bin_index])
        )
        for gate, value in inputs.items():
            self.gradient[gate] += sample_weight * (bit - raw_prob) * value
        self.gradient[bin_index] += sample_weight * (bit - calibrated_prob) * sign
        return -math.log2(calibrated_prob if bit else 1 - calibrated_prob)

    def update(self) -> None:
        for key, grad in self.gradient.items():
            self.squares[key] += grad**2
            self.values[key] += 0.1 * grad / math.sqrt(1 + self.squares[key])
        self.gradient.clear()


def compute_slice_costs(
    example_counts: Counter, prefix_counts: Counter, widths: tuple[int, ...]
) -> Counter:
    mixer, costs = ReferenceMixer(), Counter()
    shuffled = sorted(
        example_counts,
        key=lambda example: hash_values([*example[0], 2 * example[1] + example[2]]),
    )
    for bit_index in range(4 + max(widths)):
        pending, batch_size = 0, 64
        for history, symbol, is_training in (
            example
            for example in shuffled
            if bit_index < len(code_word(example[1], widths))
        ):
            if is_training and (pending := pending + 1) > batch_size:
                mixer.update()
                pending, batch_size = 1, min(2 * batch_size, 8192)
            prefix, bit = (
                code_word(symbol, widths)[:bit_index],
                code_word(symbol, widths)[bit_index],
            )
            counts = [
                [
                    prefix_counts[history[:length], prefix + next_bit]
                    - (is_training and length > 0 and next_bit == bit)
                    for next_bit in "01"
                ]
                for length in range(len(history) + 1)
            ]
            costs[history, symbol, is_training] += mixer.cost(
                counts, int(bit), is_training * example_counts[history, symbol, True]
            )
        mixer.update()
        mixer.squares.clear()
    return costs


def compute_sequence_bits(
    sequences: list[EncodedSequence],
    widths: tuple[int, ...],
    order: int,
    slice_symbols: int,
) -> tuple[list, int]:
    """Return each sequence's code length in bits and the number of slices used for scoring."""
    context_counts = Counter()
    prefix_counts = Counter()
    example_counts = Counter(
        example
        for sequence in sequences
        for example in generate_examples(sequence, order)
    )
    for (history, symbol, is_training), count in example_counts.items():
        code = code_word(symbol, widths)
        for length in range(order + 1):
            context_counts[history[:length]] += count
            prefix_counts.update(
                {
                    (history[:length], code[: bit_index + 1]): count * is_training
                    for bit_index in range(len(code))
                }
            )
    hot_contexts = {
        context
        for context, count in context_counts.items()
        if count > slice_symbols // 4
    } | {()}
    residual_counts = {
        context: context_counts[context]
        - sum(
            context_counts[child]
            for child in hot_contexts
            if child and child[:-1] == context
        )
        for context in hot_contexts
    }

    @cache
    def find_hot_context(history: tuple[int, ...]) -> tuple:
        length = max(
            length for length in range(order + 1) if history[:length] in hot_contexts
        )
        return history[:length], (
            hash_values(history[: length + 1]) if length < order else None
        )

    def get_slice_key(history: tuple[int, ...], position: int, salt: int) -> tuple:
        hot_context, child_hash = find_hot_context(history)
        return (
            hot_context,
            ((child_hash or hash_values([position], salt)) >> 32)
            * (residual_counts[hot_context] // slice_symbols + 1)
            >> 32,
        )

    counts_by_sequence = [
        Counter(
            (get_slice_key(example[0], position, sequence[2]), example)
            for position, example in enumerate(generate_examples(sequence, order))
        )
        for sequence in sequences
    ]
    slices = defaultdict(Counter)
    for (key, example), count in (
        entry
        for sequence_counts in counts_by_sequence
        for entry in sequence_counts.items()
    ):
        slices[key][example] += count
    costs = {
        key: compute_slice_costs(slice_counts, prefix_counts, widths)
        for key, slice_counts in slices.items()
    }
    return [
        sum(
            count * costs[key][example]
            for (key, example), count in sequence_counts.items()
        )
        for sequence_counts in counts_by_sequence
    ], len(slices)


def compute_text_bits(
    texts: list[tuple[str | None, bool, int]], slice_symbols: int
) -> tuple[list[float], int]:
    """Return the code length in bits of each (text, is_training, salt) tuple and the number of word-level slices."""
    tokenized = [tokenize(text) for text, _, _ in texts]
    counts = Counter(
        token
        for tokens, (_, is_training, _) in zip(tokenized, texts)
        if is_training
        for token in tokens
    )
    frequent_tokens = sorted(
        (-count, token)
        for token, count in counts.items()
        if count > 1 and len(token) <= 64
    )
    vocab = {token: token_id for token_id, (_, token) in enumerate(frequent_tokens, 1)}
    word_sequences = [
        ([vocab.get(token, 0) for token in tokens], *text[1:])
        for tokens, text in zip(tokenized, texts)
    ]
    bits, n_slices = compute_sequence_bits(
        word_sequences, WORD_BIT_WIDTHS, 2, slice_symbols
    )

    oov_tokens = sorted(
        {token for tokens in tokenized for token in tokens} - set(vocab)
    )
    byte_sequences = [
        (token + b" ", counts[token] > 0, xxh64_intdigest(token, 42))
        for token in oov_tokens
    ]
    oov_bits = dict(
        zip(
            oov_tokens,
            compute_sequence_bits(byte_sequences, BYTE_BIT_WIDTHS, 3, slice_symbols)[0],
        )
    )
    unseen_weight = sum(counts[token] > 0 for token in oov_tokens) + 1
    total_weight = sum(counts[token] for token in oov_tokens) + unseen_weight
    for doc_index, (tokens, (_, is_training, _)) in enumerate(zip(tokenized, texts)):
        doc_counts = Counter()
        for position, token in enumerate(
            token for token in tokens if token in oov_bits
        ):
            seen_mass = (
                doc_counts[token] + 512 * (counts[token] - is_training) / total_weight
            )
            log_unseen_mass = (
                math.log2(512 * unseen_weight / total_weight) - oov_bits[token]
            )
            bits[doc_index] += math.log2(position + 512) - (
                math.log2(seen_mass + 2**log_unseen_mass)
                if seen_mass
                else log_unseen_mass
            )
            doc_counts[token] += 1
    return bits, n_slices
