"""Generate shift handoff notes, executive summaries and a log of model calls.

Every model receives the same prompts. The default model is rule-based so that the job can run
offline. `written_by` records whether the rules or a caller-supplied model generated the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.operators import triage
from flowsift.operators.inference import TextGenerator, generate_text
from flowsift.operators.rule_model import RuleBasedModel
from flowsift.schemas import CONVERSATION_KEY
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

_MAX_OUTPUT_TOKENS = 1024
# Task name -> (facts column of the prompt DataFrame, temperature).
_TASK_CONFIGS = {
    "threat_narrative": ("findings", 0.3),
    "posture_narrative": ("facts", 0.2),
}


def threat_narrative(
    threats: DataFrame, model: TextGenerator = RuleBasedModel()
) -> DataFrame:
    """Generate a single-row shift handoff note from `top_threats`."""
    return _generate_narrative(
        "threat_narrative", triage.build_handoff_prompt(threats), model
    )


def posture_narrative(
    posture: DataFrame,
    model: TextGenerator = RuleBasedModel(),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Generate a single-row executive summary of `security_posture` with risk level and actions."""
    return _generate_narrative(
        "posture_narrative", triage.build_posture_prompt(posture, thresholds), model
    )


def model_calls(
    handoff_prompt: DataFrame,
    posture_prompt: DataFrame,
    classified: DataFrame,
    model: TextGenerator,
) -> DataFrame:
    """Return the prompt, settings and response of each model call.

    Both narratives are generated here; classification rows reuse the labels in `classified`.
    """
    # An unpartitioned window is safe here because the input holds only the top-k conversations.
    size_window = Window.orderBy(
        F.desc("total_mb"), *map(F.asc_nulls_last, CONVERSATION_KEY)
    )
    classification_calls = classified.select(
        F.lit("classification").alias("task"),
        F.row_number().over(size_window).alias("item"),
        F.col("description").alias("facts"),
        F.col("description").alias("prompt"),
        F.col("risk_classification").alias("answer"),
    )
    return (
        _call_model("threat_narrative", handoff_prompt, model)
        .unionByName(_call_model("posture_narrative", posture_prompt, model))
        .unionByName(classification_calls, allowMissingColumns=True)
    )


def _generate_narrative(
    task: str, prompt_df: DataFrame, model: TextGenerator
) -> DataFrame:
    author = F.lit("rules" if isinstance(model, RuleBasedModel) else "model").alias(
        "written_by"
    )
    return _call_model(task, prompt_df, model).select(
        F.col("answer").alias("narrative"), author
    )


def _call_model(task: str, prompt_df: DataFrame, model: TextGenerator) -> DataFrame:
    facts_col, temperature = _TASK_CONFIGS[task]
    request_df = prompt_df.select(
        F.lit(task).alias("task"),
        F.lit(1).alias("item"),
        F.col(facts_col).alias("facts"),
        "prompt",
        F.lit(_MAX_OUTPUT_TOKENS).alias("max_tokens"),
        F.lit(temperature).alias("temperature"),
    )
    return generate_text(
        request_df, "prompt", model, "answer", temperature, _MAX_OUTPUT_TOKENS
    )
