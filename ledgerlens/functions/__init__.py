"""Column builders: strings, dates, arrays, arithmetic and recoding."""
