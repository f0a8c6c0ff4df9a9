"""Reference implementation of cross-tokenizer alignment that processes one full text at a time."""

from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL
from tests.llm.support import library_encoding


def files() -> tuple[str, str]:
    return tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(files()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files()[1])


@cache
def token_bytes() -> tuple[list[bytes], list[bytes]]:
    sp_model = libraries()[1]
    encoding = library_encoding()
    byte_fallbacks = {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}
    pieces = map(sp_model.id_to_piece, range(sp_model.vocab_size()))
    return (
        encoding.decode_tokens_bytes(range(encoding.n_vocab)),
        [
            byte_fallbacks.get(piece, piece.replace("\u2581", " ").encode())
            for piece in pieces
        ],
    )


@cache
def encode(text: str | None) -> tuple[list[int], list[int]]:
    byte_tokenizer, sp_model = libraries()
    if not text:
        return [], []
    encodings = byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_model.encode(text)
    decoded = {
        b"".join(tokens[n] for n in ids)
        for tokens, ids in zip(token_bytes(), encodings)
    }
    return encodings if decoded == {f" {text}".encode()} else ([], [])


def token_spans(tokenizer_index: int, ids: list[int]) -> list[tuple[int, int, int]]:
    offsets = list(
        accumulate((len(token_bytes()[tokenizer_index][n]) for n in ids), initial=0)
    )
    return list(zip(ids, offsets, offsets[1:]))


@cache
def groups(text: str | None) -> list[tuple[int, int, list[int], list[int]]]:
    a, b = encode(text)
    a_index, b_index = (
        {0: 0}
        | {
            end: count
            for count, (_, _, end) in enumerate(token_spans(tokenizer_index, ids), 1)
        }
        for tokenizer_index, ids in enumerate((a, b))
    )
    bounds = sorted(a_index.keys() & b_index.keys())
    return [
        (i, j, a[a_index[i] : a_index[j]], b[b_index[i] : b_index[j]])
        for i, j in zip(bounds, bounds[1:])
    ]


@cache
def links(text: str | None) -> list[tuple[int, int]]:
    return [
        (a_id, b_id)
        for _, _, a, b in groups(text)
        for (a_id, a_start, a_end), (b_id, b_start, b_end) in product(
            token_spans(0, a), token_spans(1, b)
        )
        if a_start < b_end and b_start < a_end
    ]


def pair_counts(texts: Iterable[str | None]) -> Counter:
    return Counter(pair for text in texts for pair in set(links(text)))


def score_alignments(docs: list[tuple[int | None, str | None]]) -> Counter:
    counts = pair_counts(text for _, text in docs)
    max_counts = Counter()
    rows = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, text in docs:
        sizes = map(len, (*encode(text), groups(text), links(text)))
        n_top_links = sum(counts[link] == max_counts[link[0]] for link in links(text))
        serialized_groups = (
            "|".join(",".join(map(str, ids)) for ids in group[2:])
            for group in groups(text)
        )
        rows[
            (
                doc_id,
                *sizes,
                n_top_links,
                sum(map(counts.get, links(text))),
                ";".join(serialized_groups),
            )
        ] += 1
    return rows
