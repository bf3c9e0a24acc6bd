"""Tests for text operators against known results. All sentences are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit, upper, when
from loomstat.functions.text import tokenize
from loomstat.operators.text import ngrams, senses
from loomstat.operators.text.answering import answer_questions, synthesize_texts
from loomstat.operators.text.extraction import build_year_crosswalk
from loomstat.operators.text.generation import complete_prompts
from loomstat.operators.text.spelling import one_edit_candidates
from loomstat.operators.text.translation import translate_texts
from loomstat.operators.text.vocabulary import align_embeddings, build_vocabulary
from loomstat.plans.content.descriptions import topic_model
from loomstat.plans.content.documents import page_summary_digest
from loomstat.plans.language.models import prompt_completion
from loomstat.plans.repos.starred import write_starred_repo_digest
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_sorted_pandas,
    collect_sorted_rows,
    get_sample_dir,
    read_pandas_table,
    session_settings,
    table,
    read_text_files,
)


def texts(*values):
    return table("id int, text string", *enumerate(values))


def test_perplexity_matches_known_values():
    model = ngrams.fit_ngram_model(texts("a a b c"), tokenize("text"), 1, pad=False)
    scores_pdf = to_sorted_pandas(
        ngrams.score_sequences(
            texts("a b", "z", None), ["id"], tokenize("text"), model, 1, pad=False
        ),
        "id",
    )
    assert scores_pdf.perplexity.tolist() == pytest.approx([math.sqrt(8), 1e6])


def test_builds_vocabulary_and_aligns_embeddings():
    vocabulary_df = build_vocabulary(
        texts("b a c b", "d c", None), tokenize("text"), ["<unk>"], max_size=4
    )
    assert collect_sorted_rows(vocabulary_df) == [
        (0, "<unk>", 0),
        (1, "b", 2),
        (2, "c", 2),
        (3, "a", 1),
    ]
    aligned_pdf = to_sorted_pandas(
        align_embeddings(
            vocabulary_df,
            table("token string, vector array<float>", ("c", [1.0] * 4000)),
            4000,
        ),
        "token_id",
    )
    random_vectors = np.stack(aligned_pdf.vector[~aligned_pdf.pretrained])
    assert (
        aligned_pdf.pretrained.tolist() == [False, False, True, False]
        and (aligned_pdf.vector[2] == 1).all()
    )
    assert (random_vectors.mean(), random_vectors.std()) == pytest.approx(
        (0, 0.6), abs=0.02
    ) and np.abs(np.corrcoef(random_vectors) - np.eye(3)).max() < 0.06


def test_one_edit_candidates():
    dictionary_df = table(
        "word string",
        "cat",
        "act",
        "at",
        "cart",
        "cut",
        "cát",
        "caté",
        "tac",
        "cat s",
        "scat",
    )
    candidates = collect_sorted_rows(
        one_edit_candidates(table("word string", "cat", "x" * 100_000), dictionary_df),
        "candidate",
    )
    assert candidates == [("act",), ("at",), ("cart",), ("cut",), ("scat",)]


def test_ranks_senses_with_builtin_and_custom_overlap_scorers(either_size):
    contexts_df = table(
        "id int, target string, text string",
        (1, "w", "x As b y"),
        (2, "w", None),
        (3, "other", "a b"),
    )
    glosses_df = table(
        "target string, sense_no int, definition string, examples array<string>",
        ("w", 1, None, ["y"]),
        ("w", 2, "a b z", None),
    )
    scorers = {
        **senses.OVERLAP_SCORERS,
        "runs": senses.OverlapScorer(lambda run: lit(1)),
    }
    ranked_df = senses.rank_senses_by_overlap(
        contexts_df,
        "id",
        glosses_df,
        table("token string, lemma string", ("as", "a")),
        scorers,
        n=1,
    )
    assert collect_sorted_rows(ranked_df.drop("rank")) == [
        *[(1, "linear", 2, 4, 1), (1, "runs", 2, 1, 1), (1, "squared", 2, 6, 6 / 7)],
        *((2, method, 1, 0, 0) for method in sorted(scorers)),
    ]


def test_sampling_follows_ngram_counts_regardless_of_join_strategy(spark):
    ngrams_df = table(
        "context string, token string, n int",
        ("a", "b", 300),
        ("a", "</s>", 100),
        ("a", "z", 100),
        ("b", "b", 1),
    )
    prompts_df = spark.range(3000).withColumn(
        "prompt", when(col("id") > 0, "a").otherwise("q")
    )
    completions = collect_sorted_rows(
        complete_prompts(prompts_df, "id", ngrams_df, max_tokens=2)
    )
    actual_counts = Counter(
        (known, " ".join(tokens), reason) for _, _, known, tokens, reason in completions
    )
    expected_counts = {
        (True, "b b", "limit"): 1800,
        (True, "", "end"): 600,
        (True, "z", "unseen"): 600,
        (False, "", "unseen"): 1,
    }
    assert actual_counts == pytest.approx(expected_counts, rel=0.12)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(
                complete_prompts(prompts_df, "id", ngrams_df, max_tokens=2)
            )
            == completions
        )
    uniform_df = complete_prompts(
        prompts_df, "id", ngrams_df, max_tokens=1, weighted=False
    )
    assert uniform_df.where("stop_reason = 'end'").count() == pytest.approx(
        1000, rel=0.1
    )


def test_completions_use_only_observed_trigrams(spark, small_dir):
    sentences = [
        [*regex.findall(r"[\p{L}\p{N}]+", text.lower()), None]
        for text in read_pandas_table(small_dir, "voted_sentences").sentence.dropna()
    ]
    observed_trigrams = {
        trigram
        for tokens in sentences
        for trigram in zip(tokens, tokens[1:], tokens[2:])
    }
    contexts = {trigram[:2] for trigram in observed_trigrams}
    for row in prompt_completion(spark, small_dir).collect():
        tokens = [
            *row.prompt.split(),
            *row.completion,
            *[None] * (row.stop_reason == "end"),
        ]
        assert observed_trigrams.issuperset(
            zip(tokens, tokens[1:], tokens[2:])
        ) and row.prompt_known == (tuple(tokens[:2]) in contexts)
        assert (row.stop_reason == "limit") == (len(row.completion) == 20)
        assert row.stop_reason != "unseen" or tuple(tokens[-2:]) not in contexts


def test_terms_cooccur_more_within_topics_than_across_topics(spark):
    topics_pdf = to_sorted_pandas(
        topic_model(spark, get_sample_dir("sf0.1")), "topic", "rank"
    )
    descriptions = read_pandas_table(
        get_sample_dir("sf0.1"), "content_catalog"
    ).description.dropna()
    token_sets = [
        set(regex.findall(r"[\p{L}\p{N}]+", text.lower())) for text in descriptions
    ]
    term_doc_matrix = np.array(
        [[term in tokens for tokens in token_sets] for term in topics_pdf.term], float
    )
    same_topic, same_term = (
        np.equal.outer(*[topics_pdf[column].to_numpy()] * 2)
        for column in ("topic", "term")
    )
    cooccurrence = term_doc_matrix @ term_doc_matrix.T
    assert (
        topics_pdf.term.nunique() >= 25
        and cooccurrence[same_topic & ~same_term].mean()
        > cooccurrence[~same_topic & ~same_term].mean()
    )


def test_crosswalk_codes_must_immediately_follow_bracketed_year():
    crosswalk_df = build_year_crosswalk(
        texts("[13] X [13]AB_1, [13]no [2014]Y", None), ["id"], "text", [2013, 2014]
    )
    assert collect_sorted_rows(crosswalk_df) == [
        (0, 2013, "AB_1"),
        (0, 2014, "N/A"),
        (1, 2013, "N/A"),
        (1, 2014, "N/A"),
    ]


def test_extractive_and_model_generated_answers():
    questions_df = table(
        "id int, questions array<string>, context string",
        (1, ["Do cats purr?"], "Dogs bark. Cats purr! Cats nap."),
        (2, ["Why?"], "No."),
        (3, ["How?"], ""),
    )
    assert collect_sorted_rows(answer_questions(questions_df, ["id"]), "answer") == [
        (None,),
        (None,),
        ("Cats purr!",),
    ]
    model_answers_df = answer_questions(
        questions_df,
        ["id"],
        lambda: lambda prompts: [
            prompt.splitlines()[-2] for prompt in prompts.to_pylist()
        ],
    )
    assert collect_sorted_rows(model_answers_df, "id", "answer") == [
        (1, "Question: Do cats purr?"),
        (2, "Question: Why?"),
        (3, None),
    ]


def test_synthesis_uses_full_text_as_answer_context():
    documents_df = texts(
        "One. Two. Three. " + "Filler. " * 5000 + "Owls hunt at night.", None
    )
    long_text_row, null_text_row = collect_sorted_rows(
        synthesize_texts(
            documents_df,
            "id",
            "text",
            ask=lambda summary: when(
                summary != "", "Here are some:\nQ: When do owls hunt?"
            ),
        )
    )
    assert (
        long_text_row[-1]
        == "Summary: One. Two. Three.\n\nQ1: When do owls hunt?\nA1: Owls hunt at night."
    )
    assert null_text_row == (1, "", [], [], 0, "Summary: ")


def test_translates_all_segments_and_reports_errors(either_size):
    def fake_translate(segments):
        if any(
            len(segment) > 8 or "bad" in segment for segment in segments.to_pylist()
        ):
            raise ValueError("refused")
        return [segment.upper() for segment in segments.to_pylist()]

    translated_df = translate_texts(
        texts("Hi.  Hi. a long sentence", "unbreakableword", None, "ok. bad."),
        "id",
        "text",
        lambda: fake_translate,
        8,
    )
    assert collect_sorted_rows(translated_df) == [
        (0, "HI. HI. A LONG SENTENCE", None),
        (1, "UNBREAKA BLEWORD", None),
        (2, "", None),
        (3, None, "ValueError: refused"),
    ]


def test_page_digest_uses_custom_summarizer(spark, small_dir, tmp_path):
    pages = page_summary_digest(
        spark, small_dir, lambda content: upper(content), f"{tmp_path}/digest"
    ).collect()
    digest = read_text_files(tmp_path / "digest")
    assert len(pages) == len(read_pandas_table(small_dir, "pages"))
    assert all(
        f"URL: {page.url}\nSummary: {page.content.upper()}\n" in digest
        and "track(" not in page.content
        for page in pages
    )


def test_writes_digest_with_header_per_user(spark, small_dir, tmp_path):
    for user, repos_pdf in to_sorted_pandas(
        write_starred_repo_digest(spark, small_dir, f"{tmp_path}/out"), "repo_id"
    ).groupby("user_login"):
        assert read_text_files(tmp_path / f"out/user_login={user}") == "\n".join(
            [f"# {len(repos_pdf)} starred repositories\n", *repos_pdf.entry, ""]
        )
