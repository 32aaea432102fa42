"""DataFrame-to-DataFrame operators: change-feed collapsing, ledgers, merges, regressions, log rules."""
