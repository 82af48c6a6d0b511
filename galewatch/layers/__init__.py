"""Row-level transformations from bronze responses to daily silver rows and scored gold rows."""
