-- uses: responses
SELECT line_id, dcx_id, seq_nb FROM responses WHERE NOT answers_single AND complete
