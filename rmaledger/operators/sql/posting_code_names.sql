-- Every posting with its source name and document type name.
WITH dt AS (
  SELECT upper(rtrim(source)) AS source, upper(rtrim(document_type)) AS document_type,
         source_name, document_type_name
  FROM gl_document_type
), src AS (SELECT source, MIN(source_name) AS source_name FROM dt GROUP BY source),
   doc AS (SELECT source, document_type, MIN(document_type_name) AS document_type_name
           FROM dt GROUP BY source, document_type),
   gl AS (SELECT subpost, sequence, upper(rtrim(source)) AS source,
                 upper(rtrim(document_type)) AS document_type FROM gl_posting)
SELECT gl.subpost, gl.sequence, gl.source, gl.document_type, src.source_name, doc.document_type_name
FROM gl
LEFT JOIN src ON src.source = gl.source
LEFT JOIN doc ON doc.source = gl.source AND doc.document_type = gl.document_type
