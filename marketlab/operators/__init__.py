"""DataFrame-to-DataFrame operators: ticks, bars, trades, normality, sentiment, model."""
