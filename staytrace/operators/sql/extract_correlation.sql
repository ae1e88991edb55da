-- uses: messages
SELECT line_id, simple_info, dcx_id, seq_nb FROM messages
