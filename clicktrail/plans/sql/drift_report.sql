WITH {drift_checks}
SELECT "check", method, score, status FROM checks UNION ALL SELECT "check", method, score, status FROM overall
