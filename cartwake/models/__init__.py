"""Models trained on the clickstream and the ad log.

Predictive models take a ``holdout_start`` date, train only on earlier data, and return predictions alongside the
actual outcomes, so every run also serves as a backtest.
"""
