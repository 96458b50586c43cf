"""Query plan helpers for running at scale: size-checked broadcasts, checkpoints and ranking."""
