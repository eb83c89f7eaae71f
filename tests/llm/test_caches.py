"""A Python process keeps one prepared tool at a time, and words are learned exactly."""

import numpy as np

from slotplan.llm.batches import kept_alone
from slotplan.llm.encoding import Encoder, Words, definition, encoder, tokenizer_file


def test_one_result_is_kept_for_all_functions():
    made = []
    one = kept_alone(lambda x: made.append(("one", x)) or x)

    @kept_alone
    def other(x):
        made.append(("other", x))
        return x

    assert [one(1), one(1), other(1), other(1), one(1), one(2)] == [1] * 5 + [2]
    assert made == [("one", 1), ("other", 1), ("one", 1), ("one", 2)]


def test_words_with_punctuation_have_the_ids_of_the_library():
    from tokenizers import Tokenizer

    # Made-up texts, some with the names of special tokens.
    texts = ["Don't, it's! 3,000. x?! ... a.b, ab.. ½, ²; 語。, 'll; don't.", "Don't don't, Don't; word word, word. Word.",
             "a<|endoftext|>b, <|startoftext|>. <|endoftext|>"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer_file(name))
        library.encode_special_tokens = True
        for _ in range(2):
            for text, ids in zip(texts, encoder(definition(tokenizer_file(name))).encode(texts), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_the_tokenizer_holds_few_results_at_once():
    encode = Encoder(definition(tokenizer_file("byte_bpe_50k.json")))
    library, calls = encode.tokenizer, []

    class Counted:
        def encode_batch_fast(self, parts, **options):
            calls.append(len(parts))
            return library.encode_batch_fast(parts, **options)

    encode.tokenizer = Counted()
    text = " ".join(f"word{number}" for number in range(2500))
    assert np.frombuffer(encode.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(calls) <= 1000 and sum(calls) >= 2500


def test_only_odd_words_pass_the_whole_tokenizer():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encode = Encoder(definition(tokenizer_file(name)))
        library, calls = encode.tokenizer, []

        class Counted:
            def encode_batch_fast(self, parts, **options):
                calls.extend(parts)
                return library.encode_batch_fast(parts, **options)

        encode.tokenizer = Counted()
        # Made-up words; the dotted capital I becomes two characters in lower case.
        text = "Élan vital,\nZwölf Möwen.\n\nA naïve İ_ words: it's x=1 ***\n end"
        assert np.frombuffer(encode.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert not {part.strip() for part in calls} & {"Élan", "vital", "Zwölf", "Möwen", "naïve", "words", "end"}


def test_few_words_are_kept_and_common_ones_stay():
    encoded = []
    words = Words(lambda word: encoded.append(word) or word.encode(), most=10)
    for number in range(1000):
        assert (words["common"], words[str(number)]) == (b"common", str(number).encode())
        assert len(words) + len(words.earlier) <= 20
    assert encoded.count("common") == 1


def test_punctuation_and_capitals_make_no_new_words():
    from tokenizers import Tokenizer

    # Made-up texts, some with characters that need care in lower case or stand for nothing.
    texts = ["So one, one. one*** One; one?!\nOne: ONE", "one\0, \0, one", "H̱ one, ẖ. İ, ß; a'b' it's, 'll, don't.", "one,", ", one. "]
    for name, most in (("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 3)):
        encode = Encoder(definition(tokenizer_file(name)))
        library = Tokenizer.from_file(tokenizer_file(name))
        for text in texts:
            assert np.frombuffer(encode.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
            if text == texts[0]:
                assert len([word for word in encode.after_space if word.lower()[:3] == "one"]) <= most
