"""Models fitted by aggregation, so training is single-pass and deterministic."""
