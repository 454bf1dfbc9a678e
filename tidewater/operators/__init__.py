"""DataFrame-to-DataFrame operators: ranking and best rows (``relational``), statistics
(``stats``), ordered series (``sequences``), vectors (``vectors``), set containment
(``sets``), skew handling (``skew``), merge policies (``merge``), data-quality rules
(``quality``) and reshaping (``reshape``)."""
