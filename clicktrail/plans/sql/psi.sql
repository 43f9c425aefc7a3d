WITH {drift_checks}
SELECT feature, psi FROM psi
