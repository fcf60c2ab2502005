"""DataFrame -> DataFrame transforms of the quote pipeline and its audits."""
