"""Query plans: each a function of (spark, root) composing the operators."""
