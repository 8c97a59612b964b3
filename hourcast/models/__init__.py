"""Day-ahead forecasters: a multi-output oblivious-tree booster fitted per series."""
