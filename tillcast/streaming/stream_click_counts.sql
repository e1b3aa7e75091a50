-- uses: click_feature_matrix
SELECT * FROM click_feature_matrix
