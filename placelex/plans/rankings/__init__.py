"""Jobs that build, update and explain the rankings of words per city and cities per word."""
