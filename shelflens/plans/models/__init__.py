"""Models that forecast sales and stock, and impute missing catalog values that degrade reports."""
