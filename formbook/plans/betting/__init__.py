"""Jobs that analyse odds and payouts, and backtest betting strategies against them."""
