"""Column expressions shared by the jobs: parsing, text normalisation,
formatting, exact group quantiles and the stored-page parser."""
