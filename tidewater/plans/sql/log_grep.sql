-- with: document_lines
SELECT doc_id, line_no, line FROM document_lines WHERE strpos(line, 'License') > 0
