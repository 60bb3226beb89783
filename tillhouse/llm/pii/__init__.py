"""PII detection: patterns generate candidate spans, and gradient-boosted trees classify them.

candidates  pattern-based candidate span generation
features    format and context features of a span, as columns
boosting    gradient-boosted tree training, and scoring as a column expression
examples    synthetic labelled texts for use when no training data is available
detection   training, calibration, detection and redaction
"""
