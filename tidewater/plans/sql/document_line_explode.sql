-- with: document_lines
SELECT doc_id, lang, line_no, line FROM document_lines
