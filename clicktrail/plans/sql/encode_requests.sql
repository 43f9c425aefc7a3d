WITH {split_log},
{valid_requests}
SELECT request_id, encoded FROM encoded
