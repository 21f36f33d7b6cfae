"""DataFrame -> DataFrame building blocks. They take column names, flag
expressions, code books and thresholds as parameters and know nothing about
particular datasets."""
