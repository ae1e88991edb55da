-- uses: responses
SELECT line_id, dcx_id, seq_nb FROM responses WHERE answers_single AND sellable
