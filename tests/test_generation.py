"""Tests for sampling from an n-gram model that is too large to broadcast."""

from loomstat.operators.text.generation import complete_prompts
from tests.support import collect_sorted_rows, table


def count_page_shuffles(plan):
    """Count the Exchange nodes in a physical plan that shuffle the n-gram model's pages."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_page_shuffles(plan.executedPlan())
    is_page_shuffle = plan.nodeName() == "Exchange" and {"page", "successor"} <= set(
        plan.schema().fieldNames()
    )
    return is_page_shuffle + sum(
        count_page_shuffles(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_model_is_not_reshuffled_per_token(as_if_huge, monkeypatch):
    ngrams_df = table(
        "context string, token string, n int", ("a", "b", 200), ("b", "a", 1)
    )
    original_checkpoint = type(ngrams_df).checkpoint
    shuffle_counts = []

    def checkpoint_spy(df):
        shuffle_counts.append(
            count_page_shuffles(df._jdf.queryExecution().executedPlan())
        )
        return original_checkpoint(df)

    monkeypatch.setattr(type(ngrams_df), "checkpoint", checkpoint_spy)
    prompts_df = table("id int, prompt string", (1, "a"), (1, "a"), (None, None))
    result_df = complete_prompts(prompts_df, "id", ngrams_df, max_tokens=3)
    assert collect_sorted_rows(result_df, "completion", "stop_reason") == [
        ([], "unseen"),
        *[(["b", "a", "b"], "limit")] * 2,
    ]
    assert sum(shuffle_counts) == 0
